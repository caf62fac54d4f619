WITH gaps AS (
    SELECT
        lowered AS keyword,
        count(*) AS searches,
        count(*) FILTER (category = 'enter') AS submits
    FROM searches
    WHERE period IS NOT NULL AND lowered IS NOT NULL AND lowered NOT IN (SELECT keyword FROM genres)
    GROUP BY lowered
)
SELECT
    *,
    row_number() OVER listed AS rank,
    sum(searches) OVER listed / sum(searches) OVER () AS cumulative_share
FROM gaps
WINDOW listed AS (ORDER BY searches DESC, keyword)
