WITH hours AS (
    SELECT date_trunc('hour', landed_at) AS landing_hour, count(*) AS num_rows,
           count(*) FILTER (created_at < date_trunc('hour', landed_at)) AS late_rows,
           count(DISTINCT date_trunc('hour', created_at)) AS hours_touched,
           list_sort(list((epoch_us(landed_at) - epoch_us(created_at)) / 1e6)) AS lags
    FROM staged_posts
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[ceil(num_rows / 2)::BIGINT] AS median_lag,
       lags[ceil(95 * num_rows / 100)::BIGINT] AS p95_lag, lags[-1] AS max_lag
FROM hours
