WITH staged_posts AS ({{page_records}})
SELECT 'post_dim' AS table_name, count(*) AS row_count FROM ({{current_posts}})
UNION ALL SELECT 'author_dim', count(*) FROM ({{current_authors}})
UNION ALL SELECT 'place_dim', count(*) FROM ({{place_dim_load}})
UNION ALL SELECT 'media_dim', count(*) FROM ({{media_dim_load}})
UNION ALL SELECT 'user_activity_fact', count(*) FROM ({{user_activity_fact}})
UNION ALL SELECT 'post_author_fact', count(*) FROM ({{post_author_fact}})
UNION ALL SELECT 'totals_fact', count(*) FROM ({{totals_fact}})
