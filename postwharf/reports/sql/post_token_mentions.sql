SELECT tweet_id, country, (count(*) OVER (PARTITION BY year, month, day, hour, tweet_id, text))::INT AS num_countries,
       year, month, day, hour
FROM (SELECT DISTINCT year, month, day, hour, tweet_id, text FROM stored_posts)
JOIN ({{countries}}) ON list_contains(string_split(lower(text), ' '), country)
