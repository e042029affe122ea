-- One row per post in each distinct page, with its readable time and the page's lookup lists.
SELECT page_id, entry_no, includes, entry.id AS tweet_id, entry.text, entry.author_id, entry.lang, entry.source,
       entry.conversation_id, entry.in_reply_to_user_id, entry.referenced_tweets, entry.geo.place_id,
       entry.attachments.media_keys, entry.public_metrics.like_count, entry.public_metrics.reply_count,
       entry.public_metrics.quote_count,
       CASE WHEN regexp_full_match(entry.created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
            THEN date_trunc('millisecond', try_cast(entry.created_at AS TIMESTAMP))::TIMESTAMPTZ END AS created_at
FROM (
    SELECT page_id, includes, unnest(data) AS entry, generate_subscripts(data, 1)::INT AS entry_no
    FROM (SELECT DISTINCT ON (page_id) * FROM search_pages)
)
WHERE entry IS NOT NULL
