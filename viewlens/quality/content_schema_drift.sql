WITH payloads AS (
    SELECT file_name, object -> '$._source' AS payload, count(*) OVER (PARTITION BY file_name) AS n
    FROM line_objects
    WHERE json_type(object, '$._source') = 'OBJECT'
),
entries AS (
    SELECT file_name, n, unnest(json_keys(payload)) AS field, unnest(payload -> '$.*') AS value
    FROM payloads
),
typed AS (
    SELECT
        *,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN lower(json_type(value))
            WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+') THEN 'integer'
            ELSE 'decimal'
        END AS json_type
    FROM entries
)
SELECT
    file_name,
    field,
    json_type,
    count(*) AS line_count,
    count(*) / n AS share,
    file_name = min(file_name) OVER (PARTITION BY field, json_type) AS first_seen
FROM typed
GROUP BY file_name, field, json_type, n
