-- Each cycle loads all lines that have landed into the dimensions as the cycle before left them.
WITH posts_0 AS (FROM stored_posts), authors_0 AS (FROM stored_authors),
     staging_1 AS MATERIALIZED (SELECT *, {{hour_key}} FROM ({{parsed_lines}}) WHERE received_at < '2024-01-01'),
     posts_1 AS MATERIALIZED (
         WITH staged_posts AS (FROM staging_1), stored_posts AS (FROM posts_0) FROM ({{post_dim_append}})),
     authors_1 AS MATERIALIZED (
         WITH staged_posts AS (FROM staging_1), stored_authors AS (FROM authors_0) FROM ({{author_dim_append}})),
     fact_1 AS (
         WITH stored_posts AS (FROM posts_1), stored_authors AS (FROM authors_1) FROM ({{hourly_fact_as_written}})),
     staging_2 AS MATERIALIZED (SELECT *, {{hour_key}} FROM ({{parsed_lines}})),
     posts_2 AS MATERIALIZED (
         WITH staged_posts AS (FROM staging_2), stored_posts AS (FROM posts_1) FROM ({{post_dim_append}})),
     authors_2 AS MATERIALIZED (
         WITH staged_posts AS (FROM staging_2), stored_authors AS (FROM authors_1) FROM ({{author_dim_append}})),
     fact_2 AS (
         WITH stored_posts AS (FROM posts_2), stored_authors AS (FROM authors_2) FROM ({{hourly_fact_as_written}})),
     staging_3 AS MATERIALIZED (SELECT *, {{hour_key}} FROM ({{parsed_lines}})),
     posts_3 AS MATERIALIZED (
         WITH staged_posts AS (FROM staging_3), stored_posts AS (FROM posts_2) FROM ({{post_dim_append}})),
     authors_3 AS MATERIALIZED (
         WITH staged_posts AS (FROM staging_3), stored_authors AS (FROM authors_2) FROM ({{author_dim_append}})),
     fact_3 AS (
         WITH stored_posts AS (FROM posts_3), stored_authors AS (FROM authors_3) FROM ({{hourly_fact_as_written}}))
SELECT cycle, year, month, day, hour,
       count(*) FILTER (kind = 'staging') AS staged_rows, count(*) FILTER (kind = 'authors') AS author_rows,
       count(*) FILTER (kind = 'posts') AS post_rows, count(*) FILTER (kind = 'fact') AS fact_rows,
       max(num_tweets) AS num_tweets
FROM (
    SELECT 1 AS cycle, 'staging' AS kind, * FROM staging_1
    UNION ALL BY NAME SELECT 1 AS cycle, 'authors' AS kind, * FROM authors_1
    UNION ALL BY NAME SELECT 1 AS cycle, 'posts' AS kind, * FROM posts_1
    UNION ALL BY NAME SELECT 1 AS cycle, 'fact' AS kind, * FROM fact_1
    UNION ALL BY NAME SELECT 2 AS cycle, 'staging' AS kind, * FROM staging_2
    UNION ALL BY NAME SELECT 2 AS cycle, 'authors' AS kind, * FROM authors_2
    UNION ALL BY NAME SELECT 2 AS cycle, 'posts' AS kind, * FROM posts_2
    UNION ALL BY NAME SELECT 2 AS cycle, 'fact' AS kind, * FROM fact_2
    UNION ALL BY NAME SELECT 3 AS cycle, 'staging' AS kind, * FROM staging_3
    UNION ALL BY NAME SELECT 3 AS cycle, 'authors' AS kind, * FROM authors_3
    UNION ALL BY NAME SELECT 3 AS cycle, 'posts' AS kind, * FROM posts_3
    UNION ALL BY NAME SELECT 3 AS cycle, 'fact' AS kind, * FROM fact_3
)
GROUP BY ALL
