SELECT lowered AS keyword, category, count(lowered) AS count
FROM searches
GROUP BY lowered, category
ORDER BY count DESC, lowered NULLS LAST, category NULLS LAST
LIMIT 30
