SELECT page_id, entry_no, tweet_id, text, created_at, like_count, reply_count, quote_count, author_id, author_username,
       verified, author_followers_count, author_following_count, author_tweet_count
FROM ({{page_records}})
