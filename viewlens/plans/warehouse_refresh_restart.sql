SELECT
    'viewing_profile' AS table_name,
    count(*) AS source_rows,
    count(DISTINCT Contract) FILTER (Contract <> '0' AND Type IS NOT NULL) AS row_count
FROM records LEFT JOIN app_types USING (AppName)
WHERE Date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
UNION ALL
SELECT 'keyword_popularity', count(*), count(DISTINCT (lowered, category))
FROM searches
WHERE period IS NOT NULL
UNION ALL
SELECT 'search_trend', (SELECT count(period) FROM searches), count(*)
FROM trends
WHERE matching = 'exact'
