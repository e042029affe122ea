-- Each post's first entry in the last page that has it.
SELECT * FROM ({{page_entries}})
WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY page_id DESC, entry_no) = 1
