WITH posts AS (
    SELECT author_id, {{padded_words}} AS words,
           list_filter(includes.places, lambda p: p.id = place_id)[1].country_code AS origin_code
    FROM ({{latest_entries}})
)
SELECT origin_code, country, count(*) AS num_tweets, count(DISTINCT author_id) AS num_authors,
       count(*) / origin_tweets AS origin_share
FROM (SELECT *, count(*) OVER (PARTITION BY origin_code) AS origin_tweets FROM posts WHERE origin_code IS NOT NULL)
JOIN ({{countries}}) ON contains(words, ' ' || country || ' ')
GROUP BY origin_code, country, origin_tweets
