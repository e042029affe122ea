WITH RECURSIVE edges AS (
    SELECT author_id, target_id, replies / sum(replies) OVER (PARTITION BY author_id) AS part FROM ({{author_reply_edges}})
), nodes AS (
    SELECT author_id, count(*) OVER () AS n, author_id NOT IN (SELECT author_id FROM edges) AS is_sink
    FROM (SELECT author_id FROM edges UNION SELECT target_id FROM edges)
), moves AS (
    SELECT * FROM edges UNION ALL SELECT author_id, author_id, 0 FROM nodes
), ranks AS (
    SELECT 0 AS step, author_id, 1 / n AS influence FROM nodes
    UNION ALL
    SELECT step + 1, target_id,
           0.15 / n + 0.85 * (sum(part * influence) + sum(sum(CASE WHEN is_sink THEN influence ELSE 0 END)) OVER () / n)
    FROM ranks JOIN nodes USING (author_id) JOIN moves USING (author_id)
    WHERE step < 20
    GROUP BY step, target_id, n
)
SELECT author_id, influence FROM ranks WHERE step = 20
