SELECT
    Contract,
    a.most_watch AS most_watch_a,
    b.most_watch AS most_watch_b,
    a.total_seconds AS seconds_a,
    b.total_seconds AS seconds_b,
    if(a.most_watch = b.most_watch, 'Unchanged', 'Changed') AS Trending_type,
    if(a.most_watch = b.most_watch, 'Unchanged', a.most_watch || '-' || b.most_watch) AS Previous
FROM profiles a JOIN profiles b USING (Contract)
WHERE a.scope = 'early April' AND b.scope = 'late April'
