SELECT 'genre' AS table_name, 'primary_key' AS check_name,
       CAST(coalesce(sum(CASE WHEN genre_id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations
FROM (SELECT genre_id, count(*) AS n FROM g GROUP BY genre_id)
UNION ALL SELECT 'genre', 'not_null_genre_name', CAST(count(*) FILTER (WHERE genre_name IS NULL) AS BIGINT) FROM g
UNION ALL SELECT 'movie', 'primary_key', CAST(coalesce(sum(CASE WHEN movie_id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
          FROM (SELECT movie_id, count(*) AS n FROM m GROUP BY movie_id)
UNION ALL SELECT 'movie', 'not_null_title', CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) FROM m
UNION ALL SELECT 'movie_genre', 'primary_key', CAST(coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
          FROM (SELECT movie_id, genre_id, count(*) AS n FROM b GROUP BY movie_id, genre_id)
UNION ALL SELECT 'movie_genre', 'foreign_key_movie', CAST(count(*) AS BIGINT) FROM b WHERE movie_id NOT IN (SELECT movie_id FROM m)
UNION ALL SELECT 'movie_genre', 'foreign_key_genre', CAST(count(*) AS BIGINT) FROM b WHERE genre_id NOT IN (SELECT genre_id FROM g WHERE genre_id IS NOT NULL)
UNION ALL SELECT 'movie_daily_stat', 'primary_key', CAST(coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
          FROM (SELECT movie_id, snapshot_date, count(*) AS n FROM f GROUP BY movie_id, snapshot_date)
UNION ALL SELECT 'movie_daily_stat', 'foreign_key_movie', CAST(count(*) AS BIGINT) FROM f WHERE movie_id NOT IN (SELECT movie_id FROM m)
