-- Exact mean of the last seven observations, rounded half away from zero with integer arithmetic.
SELECT movie_id, title, snapshot_date, popularity,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n * 10000) // (2 * n * 10000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END
           AS rolling_7day_avg_popularity
FROM (
    SELECT f.movie_id, m.title, f.snapshot_date, f.popularity,
           sum(CAST(f.popularity * 1000000 AS HUGEINT)) OVER w AS s,
           count(f.popularity) OVER w AS n
    FROM f JOIN m ON f.movie_id = m.movie_id
    WINDOW w AS (PARTITION BY f.movie_id ORDER BY f.snapshot_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
