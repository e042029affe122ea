SELECT batch_id, count(*) AS num_lines, count(created_at) FILTER (tweet_id IS NOT NULL) AS valid_lines,
       sum(strlen(value))::BIGINT AS num_bytes, max(received_at) AS last_received_at,
       min(created_at) FILTER (tweet_id IS NOT NULL) AS oldest_post_at,
       max(created_at) FILTER (tweet_id IS NOT NULL) AS newest_post_at
FROM ({{parsed_lines}})
GROUP BY batch_id
