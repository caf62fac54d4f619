-- Terms shared by the statements that lie beside the queries.
WITH
content_types (Type, priority, codes) AS (
    VALUES
        ('Television', 1, ['CHANNEL', 'DSHD', 'KPLUS', 'KPlus']),
        ('Feature film', 2, ['VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET']),
        ('Entertainment', 3, ['RELAX']),
        ('Kid', 4, ['CHILD']),
        ('Sport', 5, ['SPORT'])
),
app_types AS (SELECT unnest(codes) AS AppName, Type FROM content_types),
records AS (SELECT _id, file_date AS Date, _source.* FROM content_log),
views AS (SELECT * FROM records JOIN app_types USING (AppName) WHERE Contract <> '0'),

-- The viewing log after late deliveries.
newest_deliveries AS (
    SELECT * FROM content_late
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY received_at DESC, delivery_id DESC) = 1
),
merged_records AS (
    SELECT *, 'log' AS origin FROM records WHERE _id NOT IN (SELECT _id FROM content_late)
    UNION ALL
    SELECT _id, file_date, _source.*, if(_id IN (SELECT _id FROM records), 'updated', 'inserted')
    FROM newest_deliveries
    WHERE _source IS NOT NULL
),

-- Raw viewing lines with their status and fields.
line_objects AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.json')
            THEN try_strptime(file_name[1:8], '%Y%m%d')::DATE END AS Date,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM content_lines
),
line_statuses AS (
    SELECT
        *,
        CASE
            WHEN Date IS NULL THEN 'bad_name'
            WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN object IS NULL THEN 'malformed'
            WHEN json_type(object, '$._source') IS DISTINCT FROM 'OBJECT' THEN 'no_source'
            WHEN coalesce(json_type(object, '$._source.TotalDuration'), 'NULL') = 'NULL' THEN 'ok'
            WHEN json_type(object, '$._source.TotalDuration') IN ('BIGINT', 'UBIGINT')
                AND try_cast(object ->> '$._source.TotalDuration' AS BIGINT) IS NOT NULL THEN 'ok'
            ELSE 'bad_duration'
        END AS status
    FROM line_objects
),
line_records AS (
    SELECT
        line_id,
        Date,
        object ->> '$._source.Contract' AS Contract,
        object ->> '$._source.AppName' AS AppName,
        try_cast(object ->> '$._source.TotalDuration' AS BIGINT) AS TotalDuration
    FROM line_statuses
    WHERE status = 'ok'
),
line_views AS (SELECT * FROM line_records JOIN app_types USING (AppName) WHERE Contract <> '0'),

-- Profiles of several selections of views, told apart by their scope.
scoped_views AS (
    SELECT 'all' AS scope, Contract, Type, Date, TotalDuration FROM views
    UNION ALL
    SELECT strftime(Date, 'month %Y-%m-01'), Contract, Type, Date, TotalDuration FROM views
    UNION ALL
    SELECT if(day(Date) <= 15, 'early April', 'late April'), Contract, Type, Date, TotalDuration
    FROM views
    WHERE Date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
    UNION ALL
    SELECT 'merged', Contract, Type, Date, TotalDuration
    FROM merged_records JOIN app_types USING (AppName)
    WHERE Contract <> '0'
    UNION ALL
    SELECT 'without repeats', Contract, Type, min(Date), TotalDuration
    FROM views
    GROUP BY _id, Contract, Mac, AppName, Type, TotalDuration
    UNION ALL
    SELECT 'April lines', Contract, Type, Date, TotalDuration
    FROM line_views
    WHERE Date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
),
type_seconds AS (
    SELECT
        scope,
        Contract,
        t.Type,
        priority,
        coalesce(sum(TotalDuration) FILTER (v.Type = t.Type), 0)::BIGINT AS seconds,
        count(DISTINCT Date) FILTER (v.Type = t.Type) AS days
    FROM scoped_views v, content_types t
    GROUP BY scope, Contract, t.Type, priority
),
profiles AS (
    SELECT
        scope,
        Contract,
        max(seconds) FILTER (Type = 'Entertainment') AS Entertainment,
        max(seconds) FILTER (Type = 'Feature film') AS Feature_film,
        max(seconds) FILTER (Type = 'Kid') AS Kid,
        max(seconds) FILTER (Type = 'Sport') AS Sport,
        max(seconds) FILTER (Type = 'Television') AS Television,
        first(Type ORDER BY seconds DESC, priority) AS most_watch,
        coalesce(string_agg(Type, '-' ORDER BY Type) FILTER (seconds <> 0), '') AS customer_taste,
        sum(days)::BIGINT AS Log_count,
        if(sum(days) > 4, 'high', 'low') AS customer_activeness,
        sum(seconds)::BIGINT AS total_seconds
    FROM type_seconds
    GROUP BY scope, Contract
),

-- Search events with their period and their repaired keyword.
searches AS (
    SELECT
        *,
        CASE
            WHEN folder_date BETWEEN DATE '2022-06-01' AND DATE '2022-06-14' THEN 'June'
            WHEN folder_date BETWEEN DATE '2022-07-01' AND DATE '2022-07-14' THEN 'July'
        END AS period,
        date_trunc('month', folder_date)::DATE AS month,
        lower(keyword) AS lowered,
        trim(regexp_replace(lower(nfc_normalize(keyword)), '[\t-\r\x85\pZ]+', ' ', 'g')) AS folded
    FROM search_log
),
submitted AS (SELECT * FROM searches WHERE category = 'enter' AND keyword IS NOT NULL),
folded_counts AS (
    SELECT folded AS keyword, count(*) AS submits FROM submitted WHERE folded <> '' GROUP BY folded
),
keyword_moves AS (
    SELECT
        user_id,
        lag(lowered) OVER typed AS from_keyword,
        lowered AS to_keyword,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER typed)) / 1e6 AS gap
    FROM (
        SELECT DISTINCT user_id, event_time, event_id, lowered
        FROM searches
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND keyword IS NOT NULL
    )
    WINDOW typed AS (PARTITION BY user_id ORDER BY event_time, event_id, lowered)
    QUALIFY from_keyword <> to_keyword AND gap <= 120
),

-- The keyword map and the returned sheets.
genres AS (
    SELECT keyword, min(category) AS genre
    FROM keyword_category
    WHERE keyword IS NOT NULL
    GROUP BY keyword
),
genre_submits AS (SELECT * FROM submitted JOIN genres USING (keyword) WHERE genre IS NOT NULL),
repaired_entries AS (
    SELECT
        trim(regexp_replace(lower(nfc_normalize(keyword)), '[\t-\r\x85\pZ]+', ' ', 'g')) AS keyword,
        trim(category, ' ') AS category
    FROM keyword_category
),
folded_genres AS (SELECT keyword, min(category) AS genre FROM repaired_entries GROUP BY keyword),
folded_labels AS (SELECT * FROM folded_genres WHERE keyword <> '' AND genre IS NOT NULL),
sheet_fields AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){3}') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM label_lines
    WHERE line_no > 1
),
sheet_labels AS (
    SELECT line_id, fields[2] AS keyword, fields[3] AS category
    FROM sheet_fields
    WHERE fields[2] IS NOT NULL AND fields[3] IS NOT NULL
),

-- The user trend under three ways of matching keywords.
matched_submits AS (
    SELECT 'exact' AS matching, user_id, period, keyword, genre
    FROM submitted JOIN genres USING (keyword)
    UNION ALL
    SELECT 'folded', user_id, period, folded, genre
    FROM submitted JOIN folded_genres g ON g.keyword = folded
    UNION ALL
    SELECT 'relabelled', user_id, period, keyword, coalesce(label, genre)
    FROM genres
    FULL JOIN (
        SELECT keyword, arg_max(category, line_id) AS label FROM sheet_labels GROUP BY keyword
    ) USING (keyword)
    JOIN submitted USING (keyword)
),
top_keywords AS (
    SELECT matching, user_id, period, keyword, genre
    FROM matched_submits
    GROUP BY matching, user_id, period, keyword, genre
    QUALIFY row_number() OVER (
        PARTITION BY matching, user_id, period ORDER BY count(*) DESC, keyword
    ) = 1
),
trends AS (
    SELECT
        matching,
        user_id,
        a.keyword AS most_search_month6,
        a.genre AS category_month6,
        b.keyword AS most_search_month7,
        b.genre AS category_month7,
        if(a.genre = b.genre, 'Unchanged', 'Changed') AS Trending_type,
        if(a.genre = b.genre, 'Unchanged', a.genre || '-' || b.genre) AS Previous
    FROM top_keywords a JOIN top_keywords b USING (matching, user_id)
    WHERE a.period = 'June' AND b.period = 'July'
),

current_contracts AS (
    SELECT user_id, first(contract ORDER BY linked_at DESC NULLS LAST, contract) AS Contract
    FROM user_contracts
    WHERE user_contracts.contract <> '0'
    GROUP BY user_id
)
