-- Every response with its outcome, and the posts and users of the accepted ones.
SELECT response_id, fetched_at, status_code,
       list_transform(page.data, lambda entry: from_json(
           CASE WHEN json_type(entry) <> 'OBJECT' THEN '{}' ELSE entry END,
           '{"id": "VARCHAR", "text": "VARCHAR", "created_at": "VARCHAR", "author_id": "VARCHAR",
             "public_metrics": {"like_count": "INT", "reply_count": "INT", "quote_count": "INT"} }'
       )) AS data,
       page.includes,
       CASE WHEN status_code <> 200 THEN 'failed' WHEN page IS NULL THEN 'unreadable'
            WHEN list_count(page.data) > 0 THEN 'ok' ELSE 'empty' END AS outcome
FROM (
    SELECT *, from_json(
        CASE WHEN status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END,
        '{"data": ["JSON"],
          "includes": {"users": [{"id": "VARCHAR", "username": "VARCHAR", "verified": "BOOLEAN", "public_metrics":
                    {"followers_count": "INT", "following_count": "INT", "tweet_count": "INT"} }]} }'
    ) AS page
    FROM api_responses
)
