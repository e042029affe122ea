WITH named AS (
    SELECT year, month, day, hour, country, count(*) AS posts FROM ({{country_mentions}}) GROUP BY ALL
), leaders AS (
    SELECT *, sum(posts) OVER same_hour AS mentions FROM named
    WINDOW same_hour AS (PARTITION BY year, month, day, hour)
    QUALIFY posts = max(posts) OVER same_hour
), measures AS (
    SELECT year, month, day, hour,
           count(*) AS num_tweets,
           count(*) FILTER (verified) AS num_verified,
           coalesce(sum(length(text)), 0)::BIGINT AS total_text_length,
           first(tweet_id ORDER BY created_at DESC, length(tweet_id) DESC, tweet_id DESC) AS most_recent_tweet_id,
           count(DISTINCT author_id) AS num_authors,
           coalesce(sum(len({{hashtag_list}})), 0)::BIGINT AS num_hashtags
    FROM ({{current_posts}}) LEFT JOIN ({{current_authors}}) USING (author_id, year, month, day, hour)
    GROUP BY ALL
)
SELECT measures.*, coalesce(mentions, 0)::BIGINT AS num_mentioned_country, country AS most_mentioned_country
FROM measures LEFT JOIN leaders USING (year, month, day, hour)
