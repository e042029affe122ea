-- Each page entry with the first profile that its page lists for the author.
SELECT * EXCLUDE (author), author.username AS author_username, author.verified,
       author.public_metrics.followers_count AS author_followers_count,
       author.public_metrics.following_count AS author_following_count,
       author.public_metrics.tweet_count AS author_tweet_count
FROM (SELECT *, list_filter(includes.users, lambda u: u.id = author_id)[1] AS author FROM ({{page_entries}}))
