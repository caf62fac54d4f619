WITH figures AS (
    SELECT
        Contract,
        ((SELECT max(Date) FROM views) - max(Date))::INT AS recency_days,
        count(DISTINCT Date)::INT AS active_days,
        coalesce(sum(TotalDuration), 0)::BIGINT AS seconds,
        count(*) OVER () AS n
    FROM views
    GROUP BY Contract
)
SELECT
    * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY seconds) - 1) // n)::INT AS time_score
FROM figures
