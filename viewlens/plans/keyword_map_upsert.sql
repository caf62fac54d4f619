WITH kept AS (
    SELECT keyword, min(category) AS previous_category
    FROM repaired_entries
    WHERE category <> ''
    GROUP BY keyword
),
handed_in AS (
    SELECT
        trim(regexp_replace(lower(nfc_normalize(keyword)), '[\t-\r\x85\pZ]+', ' ', 'g')) AS keyword,
        arg_max(trim(category, ' '), line_id) AS label
    FROM sheet_labels
    WHERE trim(category, ' ') <> ''
    GROUP BY 1
)
SELECT
    keyword,
    coalesce(label, previous_category) AS category,
    previous_category,
    CASE
        WHEN previous_category IS NULL THEN 'inserted'
        WHEN label <> previous_category THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM kept FULL JOIN handed_in USING (keyword)
WHERE keyword <> ''
