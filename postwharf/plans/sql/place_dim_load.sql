SELECT DISTINCT place_id, place.name, place.full_name, place.country, place.country_code, place.place_type, {{hour_key}}
FROM (SELECT *, list_filter(includes.places, lambda p: p.id = place_id)[1] AS place FROM ({{page_entries}}))
WHERE created_at IS NOT NULL AND place IS NOT NULL
