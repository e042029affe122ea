-- The row counts of the compaction report; the number of files is up to the writer.
SELECT {{hour_key}}, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
FROM (SELECT * EXCLUDE (landed_at), count(*) AS copies FROM staged_posts GROUP BY ALL)
GROUP BY ALL
