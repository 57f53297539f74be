WITH places AS (
    -- A movie's rank is one more than the number of movies above it on that date.
    SELECT f.movie_id, f.snapshot_date, 1 + count(above.movie_id) AS place
    FROM f LEFT JOIN f AS above
      ON above.snapshot_date = f.snapshot_date
     AND coalesce(above.popularity, 999999999999) > coalesce(f.popularity, 999999999999)
    GROUP BY f.movie_id, f.snapshot_date
), seen_before AS (
    SELECT today.movie_id, today.snapshot_date, today.place, arg_max(earlier.place, earlier.snapshot_date) AS old_place
    FROM places AS today LEFT JOIN places AS earlier
      ON earlier.movie_id = today.movie_id AND earlier.snapshot_date < today.snapshot_date
    GROUP BY ALL
)
, last_day AS (
    SELECT movie_id, old_place - place AS climb FROM seen_before
    WHERE old_place IS NOT NULL AND snapshot_date IN (SELECT max(snapshot_date) FROM f)
)
SELECT CAST(1 + count(better.movie_id) AS INTEGER) AS position, own.movie_id, m.title, own.climb AS rank_change
FROM last_day AS own
JOIN m ON m.movie_id = own.movie_id
LEFT JOIN last_day AS better
  ON better.climb > own.climb OR (better.climb = own.climb AND better.movie_id < own.movie_id)
GROUP BY own.movie_id, m.title, own.climb
HAVING count(better.movie_id) < 3
