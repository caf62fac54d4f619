SELECT Contract, Type, Date, sum(TotalDuration)::BIGINT AS TotalDuration
FROM views
GROUP BY Contract, Type, Date
