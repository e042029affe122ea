-- The lower-cased hashtags of text, in order.
list_transform(regexp_extract_all(text, '(?:^|[[:space:]])#([\p{L}\p{Nd}_]+)', 1), lambda tag: lower(tag))
