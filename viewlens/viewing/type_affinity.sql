WITH tastes AS (
    SELECT Contract, Type, count(*) OVER (PARTITION BY Type) AS contracts
    FROM type_seconds
    WHERE scope = 'all' AND seconds <> 0
)
SELECT
    a.Type AS type_a,
    b.Type AS type_b,
    a.contracts AS contracts_a,
    b.contracts AS contracts_b,
    count(*) AS contracts_both,
    count(*) / a.contracts AS confidence,
    count(*) / a.contracts * (SELECT count(DISTINCT Contract) FROM views) / b.contracts AS lift
FROM tastes a JOIN tastes b ON a.Contract = b.Contract AND a.Type <> b.Type
GROUP BY a.Type, b.Type, a.contracts, b.contracts
