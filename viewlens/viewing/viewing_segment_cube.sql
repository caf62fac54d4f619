SELECT
    coalesce(most_watch, 'ALL') AS most_watch,
    coalesce(customer_taste, 'ALL') AS customer_taste,
    coalesce(customer_activeness, 'ALL') AS customer_activeness,
    count(*) AS contracts,
    sum(total_seconds)::BIGINT AS seconds,
    avg(total_seconds) AS mean_seconds,
    count(*) / (SELECT count(DISTINCT Contract) FROM views) AS contract_share
FROM profiles p
WHERE scope = 'all'
GROUP BY CUBE (p.most_watch, p.customer_taste, p.customer_activeness)
HAVING count(*) > 0
