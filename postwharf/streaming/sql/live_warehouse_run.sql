WITH staged_posts AS ({{parsed_lines}})
SELECT * FROM ({{hourly_fact_build}})
