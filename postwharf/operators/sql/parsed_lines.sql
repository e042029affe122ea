-- Every line with its typed fields; a field of another JSON type is null.
SELECT line_id, batch_id, received_at, value, doc IS NOT NULL AS is_object,
       doc ->> 'tweet_id' AS tweet_id,
       doc ->> 'text' AS text,
       CASE WHEN regexp_full_match(doc ->> 'created_at', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3}')
            THEN try_cast(doc ->> 'created_at' AS TIMESTAMP)::TIMESTAMPTZ END AS created_at,
       try_cast(regexp_extract(doc -> 'like_count', '^-?\d+$') AS INT) AS like_count,
       try_cast(regexp_extract(doc -> 'reply_count', '^-?\d+$') AS INT) AS reply_count,
       try_cast(regexp_extract(doc -> 'quote_count', '^-?\d+$') AS INT) AS quote_count,
       doc ->> 'author_id' AS author_id,
       doc ->> 'author_username' AS author_username,
       CASE WHEN json_type(doc, '$.verified') = 'BOOLEAN' THEN (doc ->> 'verified') = 'true' END AS verified,
       try_cast(regexp_extract(doc -> 'author_followers_count', '^-?\d+$') AS INT) AS author_followers_count,
       try_cast(regexp_extract(doc -> 'author_following_count', '^-?\d+$') AS INT) AS author_following_count,
       try_cast(regexp_extract(doc -> 'author_tweet_count', '^-?\d+$') AS INT) AS author_tweet_count
FROM (SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value END AS doc FROM post_lines)
