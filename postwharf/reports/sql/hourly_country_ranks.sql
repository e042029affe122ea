SELECT year, month, day, hour, country, count(*) AS num_tweets,
       (rank() OVER (PARTITION BY year, month, day, hour ORDER BY count(*) DESC))::INT AS country_rank
FROM ({{country_mentions}})
GROUP BY year, month, day, hour, country
