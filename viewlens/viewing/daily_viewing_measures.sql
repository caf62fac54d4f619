WITH daily AS (
    SELECT
        Date,
        Type,
        count(DISTINCT Contract) AS viewers,
        coalesce(sum(TotalDuration), 0)::BIGINT AS seconds
    FROM views
    GROUP BY Date, Type
)
SELECT
    d.*,
    d.seconds / nullif((SELECT sum(seconds) FROM daily o WHERE o.Date = d.Date), 0) AS day_share,
    (
        SELECT sum(seconds)::BIGINT FROM daily o
        WHERE o.Type = d.Type AND o.Date BETWEEN date_trunc('month', d.Date) AND d.Date
    ) AS month_to_date,
    d.seconds - earlier.seconds AS week_change
FROM daily d LEFT JOIN daily earlier ON earlier.Type = d.Type AND earlier.Date = d.Date - 7
