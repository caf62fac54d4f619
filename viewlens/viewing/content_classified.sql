SELECT Contract, Date, Type, TotalDuration FROM views
