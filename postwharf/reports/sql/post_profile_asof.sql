WITH posts AS (
    SELECT DISTINCT tweet_id, author_id, year, month, day, hour, [year, month, day, hour] AS posted
    FROM stored_posts
    WHERE tweet_id IS NOT NULL AND list_count([year, month, day, hour]) = 4
), snapshots AS (
    SELECT * EXCLUDE (author_id, year, month, day, hour), author_id AS owner_id, [year, month, day, hour] AS taken
    FROM stored_authors
    WHERE list_count([year, month, day, hour]) = 4
)
SELECT * EXCLUDE (posted, taken, owner_id),
       CASE WHEN taken = posted THEN 'same_hour' WHEN taken < posted THEN 'earlier' ELSE 'none' END AS match_kind
FROM posts LEFT JOIN snapshots ON owner_id = author_id AND taken <= posted
QUALIFY row_number() OVER (PARTITION BY tweet_id, author_id, posted ORDER BY taken DESC, {{snapshot_order}}) = 1
