WITH staged_posts AS (
    SELECT * FROM ({{page_records}})
    WHERE lang = 'en' AND contains({{padded_words}}, ' egypt ')
      AND created_at >= TIMESTAMPTZ '2023-12-30 23:00:00+00' AND created_at < TIMESTAMPTZ '2024-01-04 18:00:00+00'
)
SELECT * FROM ({{hourly_fact_build}})
