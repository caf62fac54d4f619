SELECT
    Type,
    row_number() OVER (PARTITION BY Type ORDER BY seconds DESC, Contract)::INT AS rank,
    Contract,
    seconds,
    seconds / nullif(sum(seconds) OVER (PARTITION BY Type), 0) AS type_share
FROM type_seconds
WHERE scope = 'all' AND days > 0
QUALIFY rank <= 100
