SELECT created_at::DATE AS post_date,
       (row_number() OVER (PARTITION BY created_at::DATE ORDER BY engagement DESC, tweet_id))::INT AS post_rank,
       tweet_id, author_id, text, engagement
FROM ({{current_posts}})
QUALIFY post_rank <= 20
