SELECT
    most_watch,
    genre,
    count(*) AS submits,
    count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY most_watch) AS share
FROM genre_submits JOIN current_contracts USING (user_id) JOIN profiles USING (Contract)
WHERE scope = 'all'
GROUP BY most_watch, genre
