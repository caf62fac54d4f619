WITH matched AS (
    SELECT
        folder_date,
        CASE
            WHEN keyword IN (SELECT keyword FROM genres) THEN 'exact'
            WHEN lowered IN (SELECT lower(keyword) FROM genres) THEN 'case'
            WHEN folded IN (SELECT keyword FROM folded_genres) THEN 'folded'
        END AS repair
    FROM submitted
)
SELECT
    folder_date,
    count(*) AS submits,
    count(*) FILTER (repair = 'exact') AS exact_matches,
    count(*) FILTER (repair = 'case') AS case_matches,
    count(*) FILTER (repair = 'folded') AS folded_matches,
    count(*) FILTER (repair IS NULL) AS unmatched,
    exact_matches / submits AS coverage
FROM matched
GROUP BY folder_date
