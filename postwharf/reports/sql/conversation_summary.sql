SELECT conversation_id, count(*) AS num_tweets, count(DISTINCT author_id) AS num_authors,
       min(created_at) AS first_post_at, max(created_at) AS last_post_at, coalesce(sum(like_count), 0)::BIGINT AS likes,
       any_value(author_id) FILTER (tweet_id = conversation_id) AS opener_id
FROM ({{latest_entries}})
WHERE conversation_id IS NOT NULL
GROUP BY conversation_id
