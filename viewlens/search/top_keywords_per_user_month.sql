WITH ranked AS (
    SELECT
        user_id,
        month,
        row_number() OVER (PARTITION BY user_id, month ORDER BY count(*) DESC, lowered)::INT
            AS rank,
        lowered AS keyword,
        count(*) AS submits,
        count(*) / sum(count(*)) OVER (PARTITION BY user_id, month) AS share
    FROM submitted
    WHERE user_id IS NOT NULL
    GROUP BY user_id, month, lowered
)
SELECT * FROM ranked LEFT JOIN genres USING (keyword) WHERE rank <= 3
