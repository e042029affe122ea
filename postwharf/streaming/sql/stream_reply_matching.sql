WITH entries AS (SELECT * FROM ({{page_entries}}) WHERE tweet_id IS NOT NULL)
SELECT DISTINCT reply.tweet_id AS reply_id, parent.tweet_id AS parent_id,
       epoch_ms(reply.created_at) - epoch_ms(parent.created_at) AS delay_ms
FROM (SELECT tweet_id, created_at, unnest(referenced_tweets) AS link FROM entries) AS reply
JOIN entries AS parent ON link.type = 'replied_to' AND link.id = parent.tweet_id
WHERE reply.created_at BETWEEN parent.created_at AND parent.created_at + INTERVAL 24 HOUR
