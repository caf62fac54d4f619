SELECT
    category_month6,
    category_month7,
    count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY category_month6) AS share_of_june,
    count(*) / sum(count(*)) OVER (PARTITION BY category_month7) AS share_of_july
FROM trends
WHERE matching = 'exact'
GROUP BY category_month6, category_month7
