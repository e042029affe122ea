SELECT ['lang_source', 'lang', 'source', 'total'][grouping(lang, source) + 1] AS grain, lang, source,
       count(*) AS num_tweets, count(DISTINCT author_id) AS num_authors, count(in_reply_to_user_id) AS num_replies
FROM ({{latest_entries}})
GROUP BY CUBE (lang, source)
