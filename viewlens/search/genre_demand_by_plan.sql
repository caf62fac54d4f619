WITH
listed AS (SELECT genre, user_id, list_distinct(plans) AS held FROM genre_submits),
by_plan AS (
    SELECT unnest(held) AS plan, genre, user_id FROM listed
    UNION ALL
    SELECT NULL, genre, user_id FROM listed WHERE coalesce(len(held), 0) = 0
),
shares AS (
    SELECT
        plan,
        genre,
        count(*) AS submits,
        count(DISTINCT user_id) AS users,
        count(*) / sum(count(*)) OVER (PARTITION BY plan) AS share
    FROM by_plan
    GROUP BY plan, genre
),
usual AS (SELECT genre, count(*) / sum(count(*)) OVER () AS usual_share FROM listed GROUP BY genre)
SELECT shares.*, share / usual_share AS lift FROM shares JOIN usual USING (genre)
