WITH demand AS (
    SELECT
        genre,
        count(*) FILTER (period = 'June') AS submits_june,
        count(*) FILTER (period = 'July') AS submits_july,
        count(DISTINCT user_id) FILTER (period = 'June') AS users_june,
        count(DISTINCT user_id) FILTER (period = 'July') AS users_july
    FROM genre_submits
    WHERE period IS NOT NULL
    GROUP BY genre
)
SELECT
    *,
    submits_june / nullif(sum(submits_june) OVER (), 0) AS share_june,
    submits_july / nullif(sum(submits_july) OVER (), 0) AS share_july,
    submits_july / nullif(submits_june, 0) AS growth
FROM demand
