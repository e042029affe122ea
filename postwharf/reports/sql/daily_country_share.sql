WITH whole_days AS (
    SELECT created_at::DATE AS post_date, count(*) AS all_tweets, sum(engagement) AS all_engagement
    FROM ({{current_posts}})
    GROUP BY ALL
), named AS (
    SELECT created_at::DATE AS post_date, country, count(*) AS num_tweets, sum(engagement)::BIGINT AS engagement
    FROM ({{country_mentions}})
    GROUP BY ALL
)
SELECT named.*, num_tweets / all_tweets AS post_share, engagement / nullif(all_engagement, 0) AS engagement_share
FROM named JOIN whole_days USING (post_date)
