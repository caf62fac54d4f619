WITH counts AS (
    SELECT
        lowered AS keyword,
        count(*) FILTER (period = 'June') AS submits_june,
        count(*) FILTER (period = 'July') AS submits_july
    FROM submitted
    GROUP BY lowered
),
placed AS (
    SELECT
        *,
        submits_july - submits_june AS change,
        if(submits_june > 0, rank() OVER (ORDER BY submits_june DESC), NULL) AS place_june,
        if(submits_july > 0, rank() OVER (ORDER BY submits_july DESC), NULL) AS place_july
    FROM counts
)
SELECT
    if(change > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY change > 0 ORDER BY abs(change) DESC, keyword)::INT AS rank,
    *
FROM placed
WHERE change <> 0
QUALIFY rank <= 50
