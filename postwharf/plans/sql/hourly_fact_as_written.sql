-- Builds every combination of post row, snapshot and mention, which the job only counts.
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY year, month, day, hour, tweet_id, text) AS named
    FROM (SELECT DISTINCT year, month, day, hour, tweet_id, text FROM stored_posts)
    JOIN ({{countries}}) ON list_contains(string_split(lower(text), ' '), country)
), leaders AS (
    SELECT year, month, day, hour, country AS most_mentioned_country
    FROM mentions
    GROUP BY year, month, day, hour, country
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY year, month, day, hour)
), measures AS (
    SELECT year, month, day, hour,
           count(DISTINCT tweet_id) AS num_tweets,
           count(*) FILTER (verified) AS num_verified,
           sum(length(text))::BIGINT AS total_text_length,
           first(tweet_id ORDER BY created_at DESC, length(tweet_id) DESC, tweet_id DESC)
               FILTER (tweet_id IS NOT NULL) AS most_recent_tweet_id,
           count(DISTINCT author_id) AS num_authors,
           sum(len(regexp_extract_all(text, '[[:space:]]#')))::BIGINT AS num_hashtags,
           sum(coalesce(named, 0))::BIGINT AS num_mentioned_country
    FROM stored_posts
    JOIN stored_authors USING (author_id, year, month, day, hour)
    LEFT JOIN (SELECT tweet_id, named FROM mentions) USING (tweet_id)
    GROUP BY ALL
)
SELECT * FROM measures JOIN leaders USING (year, month, day, hour)
