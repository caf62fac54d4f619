WITH RECURSIVE pairs AS (SELECT DISTINCT Contract, Mac FROM records WHERE Contract <> '0'),
reachable (Contract, origin) AS (
    SELECT Contract, Contract FROM pairs
    UNION
    SELECT b.Contract, origin
    FROM reachable r JOIN pairs a ON a.Contract = r.Contract JOIN pairs b ON b.Mac = a.Mac
    WHERE origin < b.Contract
),
members AS (SELECT Contract, min(origin) AS group_id FROM reachable GROUP BY Contract),
pooled AS (
    SELECT
        group_id,
        t.Type,
        priority,
        coalesce(sum(TotalDuration) FILTER (v.Type = t.Type), 0)::BIGINT AS seconds,
        count(DISTINCT Date) FILTER (v.Type = t.Type) AS days
    FROM views v JOIN members USING (Contract), content_types t
    GROUP BY group_id, t.Type, priority
)
SELECT
    group_id,
    max(seconds) FILTER (Type = 'Entertainment') AS Entertainment,
    max(seconds) FILTER (Type = 'Feature film') AS Feature_film,
    max(seconds) FILTER (Type = 'Kid') AS Kid,
    max(seconds) FILTER (Type = 'Sport') AS Sport,
    max(seconds) FILTER (Type = 'Television') AS Television,
    first(Type ORDER BY seconds DESC, priority) AS most_watch,
    coalesce(string_agg(Type, '-' ORDER BY Type) FILTER (seconds <> 0), '') AS customer_taste,
    sum(days)::BIGINT AS Log_count,
    if(sum(days) > 4, 'high', 'low') AS customer_activeness
FROM pooled
GROUP BY group_id
