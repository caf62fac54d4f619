SELECT
    Contract,
    a.total_seconds AS old_seconds,
    b.total_seconds AS new_seconds,
    a.most_watch AS old_most_watch,
    b.most_watch AS new_most_watch,
    a.Log_count AS old_log_count,
    b.Log_count AS new_log_count
FROM profiles a JOIN profiles b USING (Contract)
WHERE a.scope = 'all'
    AND b.scope = 'without repeats'
    AND (a.total_seconds, a.most_watch, a.Log_count) <> (b.total_seconds, b.most_watch, b.Log_count)
