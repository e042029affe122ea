-- Profile snapshots from best to worst.
(author_username IS NOT NULL AND author_followers_count IS NOT NULL AND author_following_count IS NOT NULL) DESC,
verified DESC, author_followers_count DESC, author_following_count DESC, author_username DESC
