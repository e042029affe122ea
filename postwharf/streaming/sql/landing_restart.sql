SELECT {{hour_key}}, count(*) AS landed_rows, count(DISTINCT tweet_id) AS num_tweets FROM ({{parsed_lines}}) GROUP BY ALL
