WITH rows AS (
    SELECT CAST(tmdb_id AS BIGINT) AS movie_id, pulled_at, id,
           raw_payload->>'$.title' AS title, raw_payload->>'$.original_title' AS original_title,
           raw_payload->>'$.original_language' AS original_language,
           try_cast(NULLIF(raw_payload->>'$.release_date', '') AS DATE) AS release_date,
           raw_payload->>'$.overview' AS overview, raw_payload->>'$.poster_path' AS poster_path
    FROM movie_raw
), marked AS (
    SELECT *, (lag(id) OVER w IS NULL
               OR title IS DISTINCT FROM lag(title) OVER w
               OR original_title IS DISTINCT FROM lag(original_title) OVER w
               OR original_language IS DISTINCT FROM lag(original_language) OVER w
               OR release_date IS DISTINCT FROM lag(release_date) OVER w
               OR overview IS DISTINCT FROM lag(overview) OVER w
               OR poster_path IS DISTINCT FROM lag(poster_path) OVER w) AS starts
    FROM rows
    WINDOW w AS (PARTITION BY movie_id ORDER BY pulled_at, id)
)
SELECT movie_id, pulled_at AS valid_from,
       lead(pulled_at) OVER (PARTITION BY movie_id ORDER BY pulled_at, id) AS valid_to,
       title, original_title, original_language, release_date, overview, poster_path
FROM marked WHERE starts
