WITH RECURSIVE posts AS (
    SELECT author_id AS a, in_reply_to_user_id AS b FROM ({{latest_entries}})
), links AS (
    SELECT a, b FROM posts WHERE a IS NOT NULL UNION SELECT b, a FROM posts WHERE b IS NOT NULL
), labelled (author_id, component_id) USING KEY (author_id) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.component_id)
    FROM labelled AS changed
    JOIN links ON a = changed.author_id
    JOIN recurring.labelled AS known ON known.author_id = b
    WHERE changed.component_id < known.component_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled
