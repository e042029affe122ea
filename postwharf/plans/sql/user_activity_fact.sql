SELECT author_id, count(*) AS num_tweets, count(DISTINCT date_trunc('hour', created_at)) AS active_hours,
       min(created_at) AS first_post_at, max(created_at) AS last_post_at,
       coalesce(sum(like_count), 0)::BIGINT AS likes, coalesce(sum(reply_count), 0)::BIGINT AS replies,
       coalesce(sum(quote_count), 0)::BIGINT AS quotes
FROM ({{current_posts}})
WHERE author_id IS NOT NULL
GROUP BY author_id
