SELECT ['hour', 'day', 'month', 'year', 'total'][bit_count(grouping(year, month, day, hour)) + 1] AS grain,
       year, month, day, hour, count(*) AS num_tweets, count(DISTINCT author_id) AS num_authors,
       coalesce(sum(engagement), 0)::BIGINT AS engagement
FROM ({{current_posts}})
GROUP BY ROLLUP (year, month, day, hour)
