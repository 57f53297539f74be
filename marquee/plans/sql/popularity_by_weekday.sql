SELECT day_of_week, is_weekend, dates, snapshots,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + n * 10000) // (2 * n * 10000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END
           AS avg_popularity
FROM (
    SELECT CAST(isodow(f.snapshot_date) AS INTEGER) AS day_of_week,
           isodow(f.snapshot_date) IN (6, 7) AS is_weekend,
           CAST(count(DISTINCT f.snapshot_date) AS BIGINT) AS dates,
           CAST(count(*) AS BIGINT) AS snapshots,
           sum(CAST(f.popularity * 1000000 AS HUGEINT)) AS s, count(f.popularity) AS n
    FROM f GROUP BY 1, 2
)
