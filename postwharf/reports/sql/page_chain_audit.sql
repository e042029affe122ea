WITH RECURSIVE stored_pages AS (
    SELECT DISTINCT page_id, run_id, request_token, meta.next_token FROM search_pages
), reached AS (
    SELECT * FROM stored_pages WHERE request_token IS NULL
    UNION
    SELECT later.*
    FROM reached JOIN stored_pages AS later ON later.run_id = reached.run_id AND later.request_token = reached.next_token
), marked AS (
    SELECT *, page_id IN (SELECT page_id FROM reached) AS is_reached,
           EXISTS (FROM stored_pages AS later WHERE later.run_id = p.run_id AND later.request_token = p.next_token) AS followed
    FROM stored_pages AS p
)
SELECT run_id, count(*) AS num_pages, count(*) FILTER (is_reached) AS reached_pages,
       bool_or(is_reached AND next_token IS NULL) AS complete,
       min(next_token) FILTER (is_reached AND NOT followed) AS resume_token
FROM marked
GROUP BY run_id
