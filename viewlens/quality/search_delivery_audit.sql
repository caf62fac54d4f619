WITH arrivals AS (
    SELECT
        *,
        min(folder_date) OVER (PARTITION BY event_id) AS first_folder,
        make_timestamp(epoch_us(event_time))::DATE AS event_date
    FROM search_log
)
SELECT
    folder_date,
    count(*) AS row_count,
    count(*) - count(DISTINCT event_id) FILTER (first_folder = folder_date) AS repeated_rows,
    count(*) FILTER (event_date < folder_date) AS late_rows,
    count(*) FILTER (event_date > folder_date) AS future_rows,
    count(*) - count(event_time) AS untimed_rows,
    count(*) - count(user_id) AS anonymous_rows,
    count(*) FILTER (coalesce(trim(keyword, ' '), '') = '') AS blank_keywords,
    count(*) FILTER (coalesce(category, '') NOT IN ('enter', 'quit')) AS odd_actions
FROM arrivals
GROUP BY folder_date
