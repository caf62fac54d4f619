SELECT line_id, s.Date, status, Contract, AppName, TotalDuration
FROM line_statuses s LEFT JOIN line_records USING (line_id)
