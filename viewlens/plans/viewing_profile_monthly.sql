SELECT try_cast(scope[7:] AS DATE) AS month, * EXCLUDE (scope, total_seconds)
FROM profiles
WHERE scope LIKE 'month %'
