WITH entries AS (SELECT includes, unnest(data) AS entry FROM ({{parsed_responses}}))
SELECT entry.id AS tweet_id, entry.text,
       CASE WHEN regexp_full_match(entry.created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
            THEN strftime(try_cast(entry.created_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') END AS created_at,
       entry.public_metrics.like_count, entry.public_metrics.reply_count, entry.public_metrics.quote_count,
       entry.author_id, author.username AS author_username, author.verified,
       author.public_metrics.followers_count AS author_followers_count,
       author.public_metrics.following_count AS author_following_count,
       author.public_metrics.tweet_count AS author_tweet_count
FROM (SELECT entry, list_filter(includes.users, lambda u: u.id = entry.author_id)[1] AS author FROM entries)
WHERE entry IS NOT NULL
