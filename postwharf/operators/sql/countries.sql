SELECT DISTINCT lower(country_name) AS country FROM country_words
