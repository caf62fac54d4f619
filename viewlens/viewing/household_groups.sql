WITH RECURSIVE pairs AS (SELECT DISTINCT Contract, Mac FROM records WHERE Contract <> '0'),
reachable (Contract, origin) AS (
    SELECT Contract, Contract FROM pairs
    UNION
    SELECT b.Contract, origin
    FROM reachable r JOIN pairs a ON a.Contract = r.Contract JOIN pairs b ON b.Mac = a.Mac
    WHERE origin < b.Contract
),
members AS (SELECT Contract, min(origin) AS group_id FROM reachable GROUP BY Contract),
sizes AS (
    SELECT group_id, count(DISTINCT Contract) AS group_contracts, count(DISTINCT Mac) AS group_boxes
    FROM members JOIN pairs USING (Contract)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
