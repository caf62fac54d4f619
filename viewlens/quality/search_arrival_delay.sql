WITH
firsts AS (
    SELECT
        min(folder_date) AS first_folder,
        (first_folder - timezone('UTC', event_time)::DATE)::INT AS delay
    FROM search_log
    GROUP BY event_id, event_time, user_id, keyword, category
),
counts AS (
    SELECT
        first_folder - if(delay BETWEEN 0 AND 7, delay, 0) AS event_date,
        if(delay BETWEEN 0 AND 7, delay, NULL) AS delay_days,
        count(*) AS events
    FROM firsts
    GROUP BY ALL
)
SELECT
    *,
    (SELECT sum(events) FROM counts WHERE event_date = c.event_date AND delay_days <= c.delay_days)
    / (SELECT sum(events) FROM counts WHERE event_date = c.event_date AND delay_days >= 0)
        AS arrived_share
FROM counts c
