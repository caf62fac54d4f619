WITH ended AS (
    SELECT lowered, client.platform AS platform, category, unnest([false, true]) AS overall
    FROM searches
    WHERE keyword IS NOT NULL AND category IN ('enter', 'quit')
),
counts AS (
    SELECT
        lowered AS keyword,
        overall,
        if(overall, NULL, platform) AS platform,
        count(*) AS searches,
        count(*) FILTER (category = 'quit') AS quits
    FROM ended
    GROUP BY ALL
)
SELECT
    *,
    quits / searches AS quit_rate,
    sum(quits) OVER alike / sum(searches) OVER alike AS usual_rate
FROM counts
WINDOW alike AS (PARTITION BY overall, platform)
QUALIFY searches >= 20
