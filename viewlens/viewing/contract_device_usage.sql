WITH counted AS (
    SELECT
        Contract,
        Mac,
        count(*) OVER (PARTITION BY Contract, Mac) AS box_views,
        count(DISTINCT Mac) OVER (PARTITION BY Contract, Date) AS daily_boxes,
        count(DISTINCT Contract) OVER (PARTITION BY Mac) AS owners
    FROM views
)
SELECT
    Contract,
    count(DISTINCT Mac) AS boxes,
    max(daily_boxes) AS peak_daily_boxes,
    count(DISTINCT Mac) FILTER (owners > 1) AS shared_boxes,
    first(Mac ORDER BY box_views DESC, Mac) FILTER (Mac IS NOT NULL) AS main_box
FROM counted
GROUP BY Contract
