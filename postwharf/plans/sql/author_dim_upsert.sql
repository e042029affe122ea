SELECT * FROM (SELECT * FROM stored_authors UNION ALL SELECT * FROM ({{current_authors}}))
WHERE author_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author_id, year, month, day, hour ORDER BY {{snapshot_order}}) = 1
