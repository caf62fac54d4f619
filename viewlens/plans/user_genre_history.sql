WITH leaders AS (
    SELECT user_id, date_trunc('week', folder_date)::DATE AS week, genre
    FROM genre_submits
    WHERE user_id IS NOT NULL
    GROUP BY user_id, week, genre
    QUALIFY row_number() OVER (PARTITION BY user_id, week ORDER BY count(*) DESC, genre) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY week)
            - row_number() OVER (PARTITION BY user_id, genre ORDER BY week) AS run
    FROM leaders
)
SELECT
    user_id,
    min(week) AS valid_from,
    lead(min(week)) OVER (PARTITION BY user_id ORDER BY min(week)) AS valid_to,
    genre,
    count(*)::INT AS weeks
FROM runs
GROUP BY user_id, genre, run
