WITH delivered AS (
    SELECT 'content_log' AS source, Date, count(*) AS n FROM records GROUP BY Date
    UNION ALL
    SELECT 'content_lines', Date, count(*) FROM line_objects WHERE Date IS NOT NULL GROUP BY Date
    UNION ALL
    SELECT 'search_log', folder_date, count(*) FROM search_log GROUP BY folder_date
),
requested AS (
    SELECT source, first_day + unnest(range(days))::INT AS Date, true AS is_requested
    FROM (
        VALUES
            ('content_log', DATE '2022-04-01', 30),
            ('content_lines', DATE '2022-04-01', 30),
            ('search_log', DATE '2022-06-01', 14),
            ('search_log', DATE '2022-07-01', 14)
    ) AS ranges (source, first_day, days)
)
SELECT
    source,
    Date,
    strftime(Date, '%Y%m%d') AS day_name,
    coalesce(n, 0) AS row_count,
    if(is_requested, if(n > 0, 'present', 'missing'), 'unrequested') AS status
FROM delivered FULL JOIN requested USING (source, Date)
