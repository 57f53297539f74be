SELECT decade, movie_count,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n * 10000) // (2 * n * 10000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END
           AS avg_rating
FROM (
    SELECT CAST(CAST(trunc(year(m.release_date) / 10) AS INTEGER) * 10 AS INTEGER) AS decade,
           CAST(count(DISTINCT m.movie_id) AS BIGINT) AS movie_count,
           sum(CAST(f.vote_average * 1000000 AS HUGEINT)) AS s, count(f.vote_average) AS n
    FROM m JOIN f ON m.movie_id = f.movie_id
    WHERE m.release_date IS NOT NULL
    GROUP BY 1
)
