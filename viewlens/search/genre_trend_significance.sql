WITH moves AS (
    SELECT category_month6 AS earlier, category_month7 AS later
    FROM trends
    WHERE matching = 'exact' AND Previous IS NOT NULL
)
SELECT
    genre,
    count(*) FILTER (earlier = genre AND later = genre) AS kept,
    count(*) FILTER (earlier <> genre AND later = genre) AS gained,
    count(*) FILTER (earlier = genre AND later <> genre) AS lost,
    (gained - lost) / sqrt(nullif(gained + lost, 0)) AS z_score,
    coalesce(abs(z_score) >= 3, false) AS significant
FROM moves, (SELECT earlier AS genre FROM moves UNION SELECT later FROM moves)
GROUP BY genre
