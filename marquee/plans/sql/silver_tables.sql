-- The four silver tables computed from the raw logs, as DuckDB common table expressions.
-- Query files that follow this prelude refer to g (genre), m (movie), b (movie_genre),
-- f (movie_daily_stat), latest_movie and latest_day.
WITH
movie_day AS (
    SELECT tmdb_id AS movie_id, CAST(pulled_at AS DATE) AS snapshot_date, id, pulled_at, raw_payload,
           row_number() OVER (PARTITION BY tmdb_id, CAST(pulled_at AS DATE) ORDER BY pulled_at DESC, id DESC) AS rn
    FROM movie_raw
),
latest_day AS (
    SELECT movie_id, snapshot_date, id, pulled_at, raw_payload FROM movie_day WHERE rn = 1
),
movie_last AS (
    SELECT tmdb_id AS movie_id, id, pulled_at, raw_payload,
           row_number() OVER (PARTITION BY tmdb_id ORDER BY pulled_at DESC, id DESC) AS rn
    FROM movie_raw
),
latest_movie AS (
    SELECT movie_id, id, pulled_at, raw_payload FROM movie_last WHERE rn = 1
),
genre_doc AS (
    SELECT raw_payload FROM genre_raw ORDER BY pulled_at DESC, id DESC LIMIT 1
),
g AS (
    SELECT CAST(e.id AS INTEGER) AS genre_id, CAST(e.name AS VARCHAR) AS genre_name
    FROM (SELECT unnest(from_json(json_extract(raw_payload, '$.genres'), '[{"id":"INTEGER","name":"VARCHAR"}]')) AS e
          FROM genre_doc)
),
m AS (
    SELECT CAST(movie_id AS BIGINT) AS movie_id,
           raw_payload->>'$.title' AS title,
           raw_payload->>'$.original_title' AS original_title,
           raw_payload->>'$.original_language' AS original_language,
           CAST(NULLIF(raw_payload->>'$.release_date', '') AS DATE) AS release_date,
           raw_payload->>'$.overview' AS overview,
           raw_payload->>'$.poster_path' AS poster_path
    FROM latest_movie
),
b AS (
    SELECT DISTINCT CAST(movie_id AS BIGINT) AS movie_id, genre_id
    FROM (SELECT movie_id, CAST(unnest(from_json(json_extract(raw_payload, '$.genre_ids'), '["INTEGER"]')) AS INTEGER) AS genre_id
          FROM latest_movie)
    WHERE genre_id IS NOT NULL
),
f AS (
    SELECT CAST(movie_id AS BIGINT) AS movie_id, snapshot_date,
           CAST(raw_payload->>'$.popularity' AS DECIMAL(18,6)) AS popularity,
           CAST(raw_payload->>'$.vote_average' AS DECIMAL(18,6)) AS vote_average,
           CAST(CAST(raw_payload->>'$.vote_count' AS DECIMAL(18,6)) AS INTEGER) AS vote_count
    FROM latest_day
)
