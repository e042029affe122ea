-- Likes plus replies plus quotes.
(coalesce(like_count, 0)::BIGINT + coalesce(reply_count, 0) + coalesce(quote_count, 0))
