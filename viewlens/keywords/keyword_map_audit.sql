SELECT
    keyword,
    concat_ws(
        ',',
        if(keyword IS NULL, 'no_keyword', NULL),
        if(count(*) > 1, 'repeated', NULL),
        if(count(DISTINCT category) > 1, 'conflict', NULL),
        if(count(category) < count(*), 'no_category', NULL),
        if(bool_or(category LIKE ' %' OR category LIKE '% '), 'padded_category', NULL),
        if(keyword LIKE ' %' OR keyword LIKE '% ', 'padded_keyword', NULL),
        if(keyword <> lower(keyword), 'not_lower', NULL),
        if(keyword <> nfc_normalize(keyword), 'not_nfc', NULL)
    ) AS issues,
    count(*) AS entries,
    (SELECT count(*) FROM submitted s WHERE s.keyword = m.keyword) AS submits
FROM keyword_category m
GROUP BY keyword
HAVING issues <> ''
