SELECT landing_date, field_name, count(*) AS num_rows, count(*) - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values
FROM (SELECT landed_at::DATE AS landing_date, COLUMNS(* EXCLUDE (landed_at))::VARCHAR FROM staged_posts)
UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (landing_date))))
GROUP BY ALL
