SELECT genre_name, avg_popularity
FROM (
    SELECT g.genre_name,
           CASE WHEN count(f.popularity) > 0 THEN CAST(CAST(sign(sum(f.popularity)) * ((2 * abs(sum(CAST(f.popularity * 1000000 AS HUGEINT))) + count(f.popularity) * 100000) // (2 * count(f.popularity) * 100000)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(18,1)) END
               AS avg_popularity
    FROM f JOIN b ON f.movie_id = b.movie_id JOIN g ON b.genre_id = g.genre_id
    WHERE f.snapshot_date = (SELECT max(snapshot_date) FROM f)
    GROUP BY g.genre_name
)
ORDER BY avg_popularity DESC NULLS FIRST, genre_name ASC
LIMIT 1
