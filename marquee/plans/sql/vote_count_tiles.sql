SELECT movie_id, snapshot_date, vote_count, vote_average,
       CAST(ntile(4) OVER (ORDER BY vote_count ASC NULLS LAST, movie_id ASC) AS INTEGER) AS tile
FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY snapshot_date DESC) AS rn FROM f
) WHERE rn = 1
