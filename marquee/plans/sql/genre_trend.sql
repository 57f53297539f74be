SELECT genre_name, snapshot_date,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n * 10000) // (2 * n * 10000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END
           AS avg_popularity,
       movie_count
FROM (
    SELECT g.genre_name, f.snapshot_date,
           sum(CAST(f.popularity * 1000000 AS HUGEINT)) AS s,
           count(f.popularity) AS n,
           CAST(count(DISTINCT f.movie_id) AS BIGINT) AS movie_count
    FROM f JOIN b ON f.movie_id = b.movie_id JOIN g ON b.genre_id = g.genre_id
    GROUP BY g.genre_name, f.snapshot_date
)
