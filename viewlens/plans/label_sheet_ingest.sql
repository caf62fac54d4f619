SELECT
    line_id,
    file_name,
    CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN fields IS NULL THEN 'malformed'
        WHEN fields[2] IS NULL THEN 'no_keyword'
        WHEN fields[3] IS NULL THEN 'no_category'
        ELSE 'ok'
    END AS status,
    fields[1] AS entry_no,
    fields[2] AS keyword,
    fields[3] AS category
FROM sheet_fields
