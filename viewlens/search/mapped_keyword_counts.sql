SELECT user_id, month, genre, keyword, count(*) AS submits
FROM submitted JOIN genres USING (keyword)
WHERE user_id IS NOT NULL
GROUP BY user_id, month, genre, keyword
