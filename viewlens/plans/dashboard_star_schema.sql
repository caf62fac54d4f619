SELECT
    date_trunc('week', Date)::DATE AS week,
    most_watch,
    coalesce(sum(seconds), 0)::BIGINT AS seconds,
    count(lowered) AS submits,
    count(genre) AS labelled_submits
FROM (
    SELECT Date, Contract, TotalDuration AS seconds FROM views
    UNION ALL BY NAME
    SELECT folder_date AS Date, Contract, lowered, genre
    FROM submitted
    LEFT JOIN current_contracts USING (user_id)
    LEFT JOIN genres ON genres.keyword = lowered
)
LEFT JOIN (SELECT Contract, most_watch FROM profiles WHERE scope = 'all') USING (Contract)
GROUP BY ALL
