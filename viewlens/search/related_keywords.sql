WITH audiences AS (
    SELECT keyword, user_id, count(*) OVER (PARTITION BY keyword) AS users
    FROM submitted JOIN genres USING (keyword)
    WHERE user_id IS NOT NULL
    GROUP BY keyword, user_id
),
scored AS (
    SELECT
        a.keyword,
        b.keyword AS related_keyword,
        count(*) AS shared_users,
        count(*) / (a.users + b.users - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.keyword <> b.keyword
    GROUP BY a.keyword, b.keyword, a.users, b.users
    HAVING count(*) >= 2
)
SELECT
    keyword,
    row_number() OVER (PARTITION BY keyword ORDER BY jaccard DESC, related_keyword)::INT AS rank,
    * EXCLUDE (keyword)
FROM scored
QUALIFY rank <= 5
