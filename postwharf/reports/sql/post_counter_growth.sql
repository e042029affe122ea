WITH seen AS (
    SELECT tweet_id, landed_at, max({{engagement}}) AS engagement FROM staged_posts WHERE tweet_id IS NOT NULL GROUP BY ALL
)
SELECT tweet_id, count(*) AS sightings, arg_min(engagement, landed_at) AS first_engagement,
       arg_max(engagement, landed_at) AS last_engagement,
       (last_engagement - first_engagement) / ((epoch_us(max(landed_at)) - epoch_us(min(landed_at))) / 3.6e9)
           AS growth_per_hour,
       count(*) FILTER (fell) AS drops
FROM (SELECT *, engagement < lag(engagement) OVER (PARTITION BY tweet_id ORDER BY landed_at) AS fell FROM seen)
GROUP BY tweet_id
HAVING count(*) > 1
