WITH activity AS (
    SELECT author_id, created_at::DATE AS active_on, min(created_at::DATE) OVER (PARTITION BY author_id) AS cohort_date
    FROM staged_posts
    WHERE tweet_id IS NOT NULL AND author_id IS NOT NULL AND created_at IS NOT NULL
), cohorts AS (
    SELECT cohort_date, count(DISTINCT author_id) AS members FROM activity GROUP BY cohort_date
)
SELECT cohort_date, (active_on - cohort_date)::INT AS days_later, count(DISTINCT author_id) AS active_authors,
       count(DISTINCT author_id) / members AS retention
FROM activity JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, active_on, members
