WITH candidates AS (
    SELECT folded AS keyword, count(DISTINCT user_id) AS users
    FROM submitted
    GROUP BY folded
    HAVING users >= 3
),
offers AS (
    SELECT *, left(keyword, unnest(range(2, least(length(keyword), 10) + 1))) AS prefix
    FROM candidates
)
SELECT
    prefix,
    row_number() OVER (PARTITION BY prefix ORDER BY users DESC, keyword)::INT AS rank,
    keyword,
    users
FROM offers
QUALIFY rank <= 5
