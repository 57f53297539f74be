SELECT pulled_at, snapshot_date, listed_rows, distinct_movies, listed_rows - distinct_movies AS repeated_listings, pages,
       coalesce(min(first_id) OVER (ORDER BY pulled_at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < first_id, false) AS loaded_late
FROM (
    SELECT pulled_at, CAST(pulled_at AS DATE) AS snapshot_date, CAST(count(*) AS BIGINT) AS listed_rows,
           CAST(count(DISTINCT tmdb_id) AS BIGINT) AS distinct_movies, CAST(count(DISTINCT page_number) AS BIGINT) AS pages,
           min(id) AS first_id
    FROM movie_raw GROUP BY pulled_at
)
