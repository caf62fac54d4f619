WITH counts AS (
    SELECT
        trim(
            regexp_replace(replace(strip_accents(lowered), 'đ', 'd'), '[\t-\r\x85\pZ]+', ' ', 'g')
        ) AS plain_form,
        keyword,
        count(*) AS n
    FROM submitted
    GROUP BY keyword, lowered
)
SELECT
    plain_form,
    count(*) AS spellings,
    sum(n)::BIGINT AS submits,
    first(keyword ORDER BY n DESC, keyword) AS usual_spelling,
    max(n) / sum(n) AS usual_share
FROM counts
WHERE plain_form <> ''
GROUP BY plain_form
HAVING count(*) >= 2
