SELECT line_id, 'landed' AS outcome, tweet_id, created_at FROM ({{valid_lines}})
UNION ALL
SELECT line_id, CASE WHEN NOT is_object THEN 'not_json' WHEN tweet_id IS NULL THEN 'no_id' ELSE 'no_time' END, NULL, NULL
FROM ({{parsed_lines}})
WHERE tweet_id IS NULL OR created_at IS NULL
