WITH
present AS (SELECT DISTINCT Contract, date_trunc('week', Date)::DATE AS week FROM views),
firsts AS (SELECT Contract, min(week) AS first_week FROM present GROUP BY Contract)
SELECT
    week,
    count(*) FILTER (is_active) AS active_contracts,
    count(*) FILTER (week = first_week) AS new_contracts,
    count(*) FILTER (is_active AND was_active) AS retained_contracts,
    count(*) FILTER (was_active IS NULL AND week > first_week) AS returned_contracts,
    count(*) FILTER (is_active IS NULL) AS lapsed_contracts
FROM (SELECT Contract, week, true AS is_active FROM present)
FULL JOIN (SELECT Contract, week + 7 AS week, true AS was_active FROM present)
    USING (Contract, week)
JOIN firsts USING (Contract)
WHERE week <= (SELECT max(week) FROM present)
GROUP BY week
