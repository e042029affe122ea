SELECT count(*) AS num_tweets, count(DISTINCT author_id) AS num_authors, count(*) FILTER (verified) AS num_verified,
       coalesce(sum(len({{hashtag_list}})), 0)::BIGINT AS num_hashtags,
       coalesce(sum(like_count), 0)::BIGINT AS likes, coalesce(sum(reply_count), 0)::BIGINT AS replies,
       coalesce(sum(quote_count), 0)::BIGINT AS quotes
FROM ({{current_posts}}) LEFT JOIN ({{current_authors}}) USING (author_id, year, month, day, hour)
