WITH found AS (
    SELECT country, tweet_id, bool_or(list_contains(pieces, country)) AS by_token,
           bool_or(contains(words, ' ' || country || ' ')) AS by_phrase
    FROM ({{countries}})
    LEFT JOIN (
        SELECT tweet_id, lower(text) AS lowered, string_split(lower(text), ' ') AS pieces, {{padded_words}} AS words
        FROM stored_posts
        WHERE tweet_id IS NOT NULL
    ) ON contains(lowered, split_part(country, ' ', 1))
    GROUP BY ALL
)
SELECT country, count(*) FILTER (by_token) AS token_posts, count(*) FILTER (by_phrase) AS phrase_posts,
       count(*) FILTER (by_phrase AND NOT by_token) AS missed_posts
FROM found
GROUP BY country
