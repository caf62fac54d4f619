SELECT
    from_keyword,
    to_keyword,
    count(*) AS moves,
    count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_keyword) AS share,
    avg(gap) AS mean_gap_seconds
FROM keyword_moves
GROUP BY from_keyword, to_keyword
QUALIFY users >= 2
