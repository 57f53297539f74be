SELECT first_seen AS snapshot_date, CAST(count(*) AS BIGINT) AS new_movies_today
FROM (SELECT movie_id, min(snapshot_date) AS first_seen FROM f GROUP BY movie_id)
GROUP BY first_seen
