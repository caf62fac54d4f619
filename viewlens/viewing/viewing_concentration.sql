WITH placed AS (
    SELECT
        Type,
        seconds AS watched,
        row_number() OVER (PARTITION BY Type ORDER BY seconds DESC) - 1 AS p,
        count(*) OVER (PARTITION BY Type) AS n
    FROM type_seconds
    WHERE scope = 'all' AND seconds > 0
)
SELECT
    Type,
    (1 + 10 * p // n)::INT AS decile,
    count(*) AS contracts,
    sum(watched)::BIGINT AS seconds,
    min(watched) AS min_seconds,
    sum(sum(watched)) OVER (PARTITION BY Type ORDER BY decile)
        / sum(sum(watched)) OVER (PARTITION BY Type) AS cumulative_share
FROM placed
GROUP BY Type, decile
