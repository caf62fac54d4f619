WITH daily AS (
    SELECT lowered AS keyword, folder_date, count(*) AS submits, count(DISTINCT user_id) AS users
    FROM submitted
    GROUP BY lowered, folder_date
)
SELECT d.keyword, d.folder_date, d.submits, d.users, avg(coalesce(b.submits, 0)) AS baseline
FROM daily d
JOIN (SELECT DISTINCT folder_date AS base_day FROM search_log)
    ON base_day BETWEEN d.folder_date - 7 AND d.folder_date - 1
LEFT JOIN daily b ON b.keyword = d.keyword AND b.folder_date = base_day
WHERE d.submits >= 5
GROUP BY d.keyword, d.folder_date, d.submits, d.users
HAVING count(*) >= 3 AND d.submits * count(*) >= 4 * coalesce(sum(b.submits), 0)
