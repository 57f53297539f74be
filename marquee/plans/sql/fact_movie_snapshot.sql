SELECT movie_id, snapshot_date, popularity, vote_average, vote_count FROM f
