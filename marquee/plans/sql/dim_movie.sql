SELECT movie_id, title, original_title, original_language, release_date, overview, poster_path FROM m
