SELECT
    AppName,
    count(*) AS row_count,
    count(DISTINCT Contract) AS contracts,
    coalesce(sum(TotalDuration), 0)::BIGINT AS seconds,
    min(Date) AS first_date,
    max(Date) AS last_date,
    (
        SELECT min(Type) FROM app_types t
        WHERE upper(t.AppName) = upper(trim(r.AppName, ' '))
            AND strlen(r.AppName) = length(r.AppName)
    ) AS suggested_type
FROM records r ANTI JOIN app_types USING (AppName)
WHERE Contract <> '0'
GROUP BY r.AppName
