WITH visits AS (
    SELECT DISTINCT Contract, Date AS visit, min(Date) OVER (PARTITION BY Contract) AS first_visit
    FROM views
),
calendar AS (
    SELECT unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY))::DATE AS Date FROM views
)
SELECT
    Date,
    count(DISTINCT Contract) FILTER (visit = Date) AS active_1d,
    count(DISTINCT Contract) FILTER (visit > Date - 7) AS active_7d,
    count(DISTINCT Contract) AS active_28d,
    count(DISTINCT Contract) FILTER (first_visit = Date) AS new_contracts,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar LEFT JOIN visits ON visit BETWEEN Date - 27 AND Date
GROUP BY Date
