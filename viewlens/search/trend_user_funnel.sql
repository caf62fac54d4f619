WITH steps AS (
    SELECT
        user_id,
        period,
        CASE
            WHEN category = 'enter' AND keyword IN (SELECT keyword FROM genres) THEN '1 mapped'
            WHEN category = 'enter' AND keyword IS NOT NULL THEN '2 unmapped'
            ELSE '3 no_submit'
        END AS step
    FROM searches
    WHERE user_id IS NOT NULL AND period IS NOT NULL
),
states AS (
    SELECT
        coalesce(substr(min(step) FILTER (period = 'June'), 3), 'absent') AS state_june,
        coalesce(substr(min(step) FILTER (period = 'July'), 3), 'absent') AS state_july
    FROM steps
    GROUP BY user_id
)
SELECT state_june, state_july, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM states
GROUP BY state_june, state_july
