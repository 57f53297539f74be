SELECT t.movie_id, m.title, t.vote_average, t.vote_count
FROM (
    SELECT movie_id, vote_count, vote_average,
           ntile(4) OVER (ORDER BY vote_count ASC NULLS LAST, movie_id ASC) AS tile
    FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY snapshot_date DESC) AS rn FROM f) WHERE rn = 1
) t JOIN m ON t.movie_id = m.movie_id
WHERE t.tile = 1 AND t.vote_average >= 7.0
