SELECT fetched_at::DATE AS fetch_date, status_code, outcome, count(*) AS responses,
       coalesce(sum(list_count(data)), 0)::BIGINT AS entries,
       coalesce(sum(list_count(list_filter(data, lambda e: list_contains(user_ids, e.author_id) IS NOT TRUE))), 0)::BIGINT
           AS entries_without_author
FROM (SELECT *, list_transform(includes.users, lambda u: u.id) AS user_ids FROM ({{parsed_responses}}))
GROUP BY ALL
