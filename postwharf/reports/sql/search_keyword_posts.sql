SELECT page_id, entry_no, tweet_id, author_id, text
FROM ({{page_entries}})
WHERE lang = 'en' AND contains({{padded_words}}, ' egypt ')
