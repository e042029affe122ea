SELECT *, {{hour_key}}
FROM (SELECT * REPLACE (created_at::TIMESTAMP::TIMESTAMPTZ AS created_at) FROM ({{collect_post_records}}))
