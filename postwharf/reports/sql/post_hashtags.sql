SELECT tweet_id, generate_subscripts(tags, 1)::INT AS tag_no, unnest(tags) AS hashtag
FROM (SELECT tweet_id, {{hashtag_list}} AS tags FROM ({{current_posts}}))
