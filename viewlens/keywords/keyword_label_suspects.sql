WITH
spelled AS (
    SELECT keyword, min(trim(genre, ' ')) OVER (PARTITION BY lower(trim(genre, ' '))) AS spelling
    FROM genres
    WHERE genre IS NOT NULL
),
titles AS (
    SELECT DISTINCT user_id, keyword, spelling AS genre FROM submitted JOIN spelled USING (keyword)
),
ballots AS (
    SELECT
        user_id,
        a.keyword,
        a.genre,
        b.genre AS liked,
        (a.keyword <> b.keyword)::INT / (count(*) OVER ballot - 1) AS vote
    FROM titles a JOIN titles b USING (user_id)
    WINDOW ballot AS (PARTITION BY user_id, a.keyword)
    QUALIFY count(*) OVER ballot > 1
),
leanings AS (
    SELECT keyword, genre, users, liked, sum(vote) / users - usual_share AS leaning
    FROM ballots
    JOIN (SELECT keyword, count(DISTINCT user_id) AS users FROM ballots GROUP BY keyword)
        USING (keyword)
    JOIN (
        SELECT liked, sum(vote) / sum(sum(vote)) OVER () AS usual_share FROM ballots GROUP BY liked
    ) USING (liked)
    GROUP BY keyword, genre, users, liked, usual_share
)
SELECT
    keyword,
    genre,
    users,
    max(leaning) FILTER (liked = genre) AS own_leaning,
    first(liked ORDER BY leaning DESC, liked) AS suggested_genre,
    max(leaning) AS suggested_leaning
FROM leanings
GROUP BY keyword, genre, users
HAVING users >= 10 AND suggested_leaning - own_leaning >= 0.15
