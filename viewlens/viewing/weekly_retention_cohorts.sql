WITH weekly AS (SELECT DISTINCT Contract, date_trunc('week', Date)::DATE AS week FROM views),
members AS (SELECT Contract, min(week) AS cohort_week FROM weekly GROUP BY Contract),
grid AS (
    SELECT
        *,
        unnest(range(((SELECT max(week) FROM weekly) - cohort_week) // 7 + 1))::INT AS week_offset
    FROM members
)
SELECT
    cohort_week,
    week_offset,
    count(*) AS cohort_size,
    count(week) AS retained,
    count(week) / count(*) AS retention
FROM grid g LEFT JOIN weekly w ON w.Contract = g.Contract AND week = cohort_week + 7 * week_offset
GROUP BY cohort_week, week_offset
