SELECT t.snapshot_date, t.position, t.movie_id, m.title, t.popularity, m.poster_path, m.overview
FROM (
    SELECT movie_id, snapshot_date, popularity,
           CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC NULLS FIRST, movie_id ASC) AS INTEGER) AS position
    FROM f
) t JOIN m ON t.movie_id = m.movie_id
WHERE t.position <= 5
