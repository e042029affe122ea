SELECT tweet_id, country, (count(*) OVER (PARTITION BY tweet_id))::INT AS num_countries, year, month, day, hour
FROM ({{country_mentions}})
