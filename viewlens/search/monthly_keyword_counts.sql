SELECT user_id, month, keyword, count(*) AS submits
FROM submitted
WHERE user_id IS NOT NULL
GROUP BY user_id, month, keyword
