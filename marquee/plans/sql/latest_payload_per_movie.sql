SELECT CAST(movie_id AS BIGINT) AS movie_id, id, pulled_at, raw_payload FROM latest_movie
