WITH visits AS (
    SELECT *, Date - lag(Date) OVER (PARTITION BY Contract ORDER BY Date) - 1 AS days_off
    FROM (SELECT DISTINCT Contract, Date FROM views)
),
numbered AS (
    SELECT *, count(*) FILTER (days_off > 0) OVER (PARTITION BY Contract ORDER BY Date) AS run
    FROM visits
),
measured AS (SELECT *, count(*) OVER (PARTITION BY Contract, run) AS streak FROM numbered)
SELECT
    Contract,
    count(*)::INT AS active_days,
    min(Date) AS first_date,
    max(Date) AS last_date,
    max(streak)::INT AS longest_streak,
    first(Date ORDER BY streak DESC, Date) AS streak_start,
    coalesce(max(days_off), 0)::INT AS longest_break
FROM measured
GROUP BY Contract
