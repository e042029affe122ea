-- One row per post and country that it names.
SELECT * EXCLUDE (words)
FROM (SELECT *, {{padded_words}} AS words FROM ({{current_posts}}))
JOIN ({{countries}}) ON contains(words, ' ' || country || ' ')
