SELECT CAST(movie_id AS BIGINT) AS movie_id, snapshot_date, id, pulled_at, raw_payload FROM latest_day
