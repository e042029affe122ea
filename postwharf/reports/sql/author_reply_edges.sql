WITH edges AS (
    SELECT author_id, in_reply_to_user_id AS target_id, count(*) AS replies
    FROM ({{latest_entries}})
    WHERE author_id <> in_reply_to_user_id
    GROUP BY ALL
)
SELECT edges.*, coalesce(back.replies, 0) AS replies_back
FROM edges LEFT JOIN edges AS back ON back.author_id = edges.target_id AND back.target_id = edges.author_id
