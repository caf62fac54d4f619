WITH paused AS (
    SELECT
        *,
        epoch_us(event_time)
            - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) AS pause
    FROM (
        SELECT DISTINCT event_id, event_time, user_id, keyword, category
        FROM search_log
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    )
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM paused
)
SELECT
    user_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS events,
    count(*) FILTER (category = 'enter') AS enters,
    count(*) FILTER (category = 'quit') AS quits,
    count(DISTINCT lower(keyword)) AS keywords
FROM numbered
GROUP BY user_id, visit
