"""Protected tables: tags and policies determine the row filter applied to each user's reads."""
