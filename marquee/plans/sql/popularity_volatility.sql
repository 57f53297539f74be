SELECT x.movie_id, m.title, x.days_tracked,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n * 10000) // (2 * n * 10000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END
           AS avg_popularity,
       x.popularity_stddev
FROM (
    SELECT movie_id, CAST(count(*) AS BIGINT) AS days_tracked,
           sum(CAST(popularity * 1000000 AS HUGEINT)) AS s, count(popularity) AS n,
           round(stddev_samp(CAST(popularity AS DOUBLE)), 2) AS popularity_stddev
    FROM f GROUP BY movie_id HAVING count(*) > 1
) x JOIN m ON x.movie_id = m.movie_id
