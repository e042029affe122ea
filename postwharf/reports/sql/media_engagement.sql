WITH posts AS (
    {{latest_entries}}
), attached AS (
    SELECT DISTINCT tweet_id, attached_key,
           coalesce(list_filter(includes.media, lambda m: m.media_key = attached_key)[1].type, 'unknown') AS kind
    FROM (SELECT tweet_id, includes, unnest(media_keys) AS attached_key FROM posts)
    WHERE attached_key IS NOT NULL
), kinds AS (
    SELECT tweet_id, {{engagement}} AS engagement, count(kind) AS attachments,
           CASE count(DISTINCT kind) WHEN 0 THEN 'none' WHEN 1 THEN min(kind) ELSE 'mixed' END AS media_kind
    FROM posts LEFT JOIN attached USING (tweet_id)
    GROUP BY ALL
)
SELECT media_kind, count(*) AS num_tweets, sum(attachments)::BIGINT AS num_attachments, avg(engagement) AS mean_engagement
FROM kinds
GROUP BY media_kind
