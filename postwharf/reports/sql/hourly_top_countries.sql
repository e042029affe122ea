SELECT * FROM ({{hourly_country_ranks}}) WHERE country_rank = 1
