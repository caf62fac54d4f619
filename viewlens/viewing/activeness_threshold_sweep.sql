SELECT
    threshold,
    count(*) FILTER (Log_count > threshold) AS high_contracts,
    high_contracts / count(*) AS contract_share,
    sum(if(Log_count > threshold, total_seconds, 0)) / nullif(sum(total_seconds), 0) AS time_share
FROM profiles, (SELECT DISTINCT Log_count AS threshold FROM profiles WHERE scope = 'all')
WHERE scope = 'all'
GROUP BY threshold
