WITH rules AS (
    SELECT rule_id, lang, {{padded_words}} AS phrase FROM (SELECT *, keyword AS text FROM search_rules)
), posts AS (
    SELECT tweet_id, author_id, lang, {{padded_words}} AS words FROM ({{latest_entries}})
)
SELECT rule_id, count(tweet_id) AS num_tweets, count(DISTINCT author_id) AS num_authors
FROM rules
LEFT JOIN posts ON trim(phrase) <> '' AND contains(words, phrase) AND (rules.lang IS NULL OR rules.lang = posts.lang)
GROUP BY rule_id
