SELECT
    period,
    genre,
    row_number() OVER (PARTITION BY period, genre ORDER BY count(*) DESC, keyword)::INT AS rank,
    keyword,
    count(*) AS submits,
    count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY period, genre) AS genre_share
FROM genre_submits
WHERE period IS NOT NULL
GROUP BY period, genre, keyword
QUALIFY rank <= 10
