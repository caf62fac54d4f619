WITH linked AS (
    SELECT Contract, user_id, genre, count(*) OVER (PARTITION BY Contract, genre) AS demand
    FROM submitted JOIN current_contracts USING (user_id) LEFT JOIN genres USING (keyword)
),
searching AS (
    SELECT
        Contract,
        count(*) AS submits,
        count(DISTINCT user_id) AS searchers,
        first(genre ORDER BY demand DESC, genre) FILTER (genre IS NOT NULL) AS top_genre
    FROM linked
    GROUP BY Contract
)
SELECT
    Contract,
    coalesce(total_seconds, 0) AS seconds,
    most_watch,
    coalesce(submits, 0) AS submits,
    coalesce(searchers, 0) AS searchers,
    top_genre
FROM (SELECT * FROM profiles WHERE scope = 'all') FULL JOIN searching USING (Contract)
