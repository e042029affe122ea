-- The exact fact is stated over staged records, so each stored post is given the best snapshot of its hour.
WITH snapshots AS (
    SELECT * FROM stored_authors
    QUALIFY row_number() OVER (PARTITION BY author_id, year, month, day, hour ORDER BY {{snapshot_order}}) = 1
), staged_posts AS (
    SELECT * EXCLUDE (year, month, day, hour)
    FROM (SELECT * EXCLUDE (year, month, day, hour), {{hour_key}} FROM stored_posts)
    LEFT JOIN snapshots USING (author_id, year, month, day, hour)
), hours AS (
    SELECT DISTINCT * EXCLUDE (most_recent_tweet_id, most_mentioned_country)
    FROM (
        SELECT *, true AS is_classic FROM ({{hourly_fact_as_written}})
        UNION ALL
        SELECT *, false FROM ({{hourly_fact_build}})
    )
)
SELECT year, month, day, hour, measure, coalesce(max(figure) FILTER (is_classic), 0) AS classic_value,
       coalesce(max(figure) FILTER (NOT is_classic), 0) AS exact_value
FROM hours UNPIVOT (figure FOR measure IN (COLUMNS('^(num|total)_')))
GROUP BY ALL
HAVING classic_value <> exact_value
