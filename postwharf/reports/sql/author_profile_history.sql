WITH observations AS (
    SELECT author_id, landed_at, author_username, verified
    FROM staged_posts
    WHERE author_id IS NOT NULL AND author_username IS NOT NULL AND verified IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author_id, landed_at ORDER BY verified DESC, author_username DESC) = 1
), changes AS (
    SELECT * FROM observations
    WINDOW in_order AS (PARTITION BY author_id ORDER BY landed_at)
    QUALIFY (author_username = lag(author_username) OVER in_order AND verified = lag(verified) OVER in_order) IS NOT TRUE
)
SELECT author_id, (row_number() OVER in_order)::INT AS version_no, author_username, verified, landed_at AS valid_from,
       lead(landed_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY author_id ORDER BY landed_at)
