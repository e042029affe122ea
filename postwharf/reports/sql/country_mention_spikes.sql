WITH counts AS (
    SELECT country, date_trunc('hour', created_at) AS hour_start, count(*) AS num_tweets
    FROM ({{country_mentions}})
    GROUP BY ALL
), baselines AS (
    SELECT scored.country, scored.hour_start, scored.num_tweets,
           avg(coalesce(earlier.num_tweets, 0)) AS baseline_mean,
           stddev_pop(coalesce(earlier.num_tweets, 0)) AS baseline_deviation
    FROM (SELECT *, hour_start - to_hours(unnest(range(1, 25))) AS baseline_hour FROM counts) AS scored
    LEFT JOIN counts AS earlier ON earlier.country = scored.country AND earlier.hour_start = baseline_hour
    GROUP BY ALL
)
SELECT *, (num_tweets - baseline_mean) / greatest(baseline_deviation, 1) AS spike_score
FROM baselines
WHERE hour_start >= (SELECT date_trunc('hour', min(created_at)) + INTERVAL 24 HOUR FROM ({{current_posts}}))
