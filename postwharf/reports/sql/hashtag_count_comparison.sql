SELECT year, month, day, hour, coalesce(sum(signs), 0)::BIGINT AS spaced_signs,
       coalesce(sum(tags), 0)::BIGINT AS num_hashtags,
       count(*) FILTER (signs > tags) AS overcounted_rows, count(*) FILTER (signs < tags) AS undercounted_rows
FROM (SELECT *, len(regexp_extract_all(text, '[[:space:]]#')) AS signs, len({{hashtag_list}}) AS tags FROM stored_posts)
GROUP BY ALL
