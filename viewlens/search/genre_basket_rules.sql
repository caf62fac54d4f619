WITH RECURSIVE items AS (
    SELECT DISTINCT user_id, genre FROM genre_submits WHERE user_id IS NOT NULL
),
subsets (user_id, chosen) AS (
    SELECT user_id, [genre] FROM items
    UNION ALL
    SELECT user_id, list_append(chosen, genre)
    FROM subsets JOIN items USING (user_id)
    WHERE genre > chosen[-1]
),
support AS (SELECT chosen, count(*) AS users FROM subsets GROUP BY chosen),
rules AS (
    SELECT *, unnest(chosen) AS consequent, (SELECT count(DISTINCT user_id) FROM items) AS n
    FROM support
)
SELECT
    a.chosen AS antecedent,
    consequent,
    r.users,
    r.users / a.users AS confidence,
    r.users / a.users * n / c.users AS lift
FROM rules r
JOIN support a ON a.chosen = [g FOR g IN r.chosen IF g <> consequent]
JOIN support c ON c.chosen = [consequent]
WHERE r.users >= 5 AND 20 * r.users >= n AND 2 * r.users >= a.users
