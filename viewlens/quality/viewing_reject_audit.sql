SELECT
    file_date AS Date,
    CASE
        WHEN _source IS NULL THEN 'no_source'
        WHEN _source.Contract IS NULL THEN 'null_contract'
        WHEN _source.Contract = '0' THEN 'zero_contract'
        WHEN _source.AppName IN (SELECT AppName FROM app_types) THEN 'kept'
        ELSE 'unknown_app'
    END AS outcome,
    count(*) AS row_count,
    count(DISTINCT _id) AS distinct_ids,
    coalesce(sum(_source.TotalDuration), 0)::BIGINT AS seconds,
    count(*) FILTER (_source.TotalDuration IS NULL) AS null_durations,
    count(*) FILTER (_source.TotalDuration < 0) AS negative_durations,
    count(*) FILTER (_source.TotalDuration > 86400) AS overlong_durations
FROM content_log
GROUP BY 1, 2
