-- The lower-cased words of text, each between two spaces.
(' ' || lower(array_to_string(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), ' ')) || ' ')
