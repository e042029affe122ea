WITH observations AS (
    SELECT author_id, landed_at::DATE AS landed_on,
           first(author_followers_count ORDER BY landed_at DESC, author_followers_count DESC) AS followers
    FROM staged_posts
    WHERE author_id IS NOT NULL AND author_followers_count IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT author_id, unnest(generate_series(min(landed_on), max(landed_on), INTERVAL 1 DAY))::DATE AS seen_date
    FROM observations
    GROUP BY author_id
)
SELECT calendar.author_id, seen_date, followers, landed_on = seen_date AS observed,
       followers::BIGINT - lag(followers) OVER (PARTITION BY calendar.author_id ORDER BY seen_date) AS follower_change
FROM calendar ASOF JOIN observations ON calendar.author_id = observations.author_id AND seen_date >= landed_on
