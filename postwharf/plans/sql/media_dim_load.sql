WITH attached AS (SELECT tweet_id, created_at, includes, unnest(media_keys) AS attached_key FROM ({{page_entries}}))
SELECT DISTINCT tweet_id, attached_key AS media_key, item.type, item.url, {{hour_key}}
FROM (SELECT *, list_filter(includes.media, lambda m: m.media_key = attached_key)[1] AS item FROM attached)
WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL AND attached_key IS NOT NULL
