SELECT * FROM ({{parsed_lines}}) WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL
