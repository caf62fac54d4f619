SELECT
    Contract,
    CASE
        WHEN a.scope IS NULL THEN 'insert'
        WHEN b.scope IS NULL THEN 'delete'
        ELSE 'update'
    END AS change,
    a.total_seconds AS old_seconds,
    b.total_seconds AS new_seconds,
    a.most_watch AS old_most_watch,
    b.most_watch AS new_most_watch,
    a.Log_count AS old_log_count,
    b.Log_count AS new_log_count
FROM (SELECT * FROM profiles WHERE scope = 'all') a
FULL JOIN (SELECT * FROM profiles WHERE scope = 'merged') b USING (Contract)
WHERE a.total_seconds IS DISTINCT FROM b.total_seconds
    OR a.most_watch <> b.most_watch
    OR a.Log_count <> b.Log_count
