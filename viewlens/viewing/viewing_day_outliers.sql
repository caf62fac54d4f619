WITH daily AS (
    SELECT Contract, Date, coalesce(sum(TotalDuration), 0)::BIGINT AS seconds
    FROM views
    GROUP BY Contract, Date
),
medians AS (
    SELECT Contract, median(seconds) AS median_seconds
    FROM daily
    GROUP BY Contract
    HAVING count(*) >= 7
),
spreads AS (
    SELECT Contract, median_seconds, median(abs(seconds - median_seconds)) AS mad_seconds
    FROM daily JOIN medians USING (Contract)
    GROUP BY Contract, median_seconds
)
SELECT *, (seconds - median_seconds) / mad_seconds AS score
FROM daily JOIN spreads USING (Contract)
WHERE mad_seconds > 0 AND seconds - median_seconds > 15 * mad_seconds
