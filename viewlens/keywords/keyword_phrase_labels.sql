SELECT
    k.keyword,
    first(l.keyword ORDER BY length(l.keyword) DESC, l.keyword) AS matched_keyword,
    first(genre ORDER BY length(l.keyword) DESC, l.keyword) AS genre,
    count(*)::INT AS labels_found,
    submits
FROM folded_counts k
JOIN folded_labels l ON contains(' ' || k.keyword || ' ', ' ' || l.keyword || ' ')
WHERE k.keyword NOT IN (SELECT keyword FROM folded_labels)
GROUP BY k.keyword, submits
