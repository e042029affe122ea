WITH matched AS (
    SELECT year, month, day, hour,
           EXISTS (FROM stored_authors AS a WHERE a.author_id = p.author_id) AS known,
           (SELECT count(*) FROM stored_authors AS a
            WHERE a.author_id = p.author_id AND a.year = p.year AND a.month = p.month AND a.day = p.day AND a.hour = p.hour
           ) AS matches
    FROM stored_posts AS p
)
SELECT year, month, day, hour, count(*) AS post_rows, count(*) FILTER (NOT known) AS unknown_author,
       count(*) FILTER (known AND matches = 0) AS other_hour, count(*) FILTER (matches = 1) AS matched_once,
       count(*) FILTER (matches > 1) AS matched_many, sum(matches)::BIGINT AS joined_rows
FROM matched
GROUP BY ALL
