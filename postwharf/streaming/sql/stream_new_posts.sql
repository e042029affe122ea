-- For lines that arrive in the order of their ids.
SELECT tweet_id, min(line_id) AS line_id, arg_min(created_at, line_id) AS created_at
FROM ({{valid_lines}}) ANTI JOIN stored_posts USING (tweet_id)
GROUP BY tweet_id
