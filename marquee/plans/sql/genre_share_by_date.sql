SELECT snapshot_date, genre_name, count(DISTINCT f.movie_id) AS movie_count, listed_movies,
       count(DISTINCT f.movie_id) / listed_movies AS share
FROM f
JOIN b USING (movie_id)
JOIN g USING (genre_id)
JOIN (SELECT snapshot_date, count(*) AS listed_movies FROM f GROUP BY snapshot_date) USING (snapshot_date)
GROUP BY snapshot_date, genre_name, listed_movies
