SELECT snapshot_date AS date,
       CAST(isodow(snapshot_date) AS INTEGER) AS day_of_week,
       CAST(month(snapshot_date) AS INTEGER) AS month,
       CAST(year(snapshot_date) AS INTEGER) AS year,
       isodow(snapshot_date) IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT snapshot_date FROM f)
