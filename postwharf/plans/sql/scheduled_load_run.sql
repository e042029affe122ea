WITH staged_posts AS ({{parsed_lines}}),
     loaded_posts AS MATERIALIZED ({{post_dim_append}}),
     loaded_authors AS MATERIALIZED ({{author_dim_append}})
SELECT * FROM (
    WITH stored_posts AS (SELECT * FROM loaded_posts), stored_authors AS (SELECT * FROM loaded_authors)
    SELECT * FROM ({{hourly_fact_as_written}})
)
