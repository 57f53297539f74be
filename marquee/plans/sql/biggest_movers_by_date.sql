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
SELECT snapshot_date, CAST(place_in_list AS INTEGER) AS position, movie_id, m.title, climb AS rank_change
FROM (
    SELECT snapshot_date, unnest(best).id AS movie_id, unnest(best).climb AS climb, unnest(range(1, len(best) + 1)) AS place_in_list
    FROM (
        SELECT snapshot_date, list({'climb': old_place - place, 'id': movie_id} ORDER BY old_place - place DESC, movie_id)[1:3] AS best
        FROM seen_before WHERE old_place IS NOT NULL GROUP BY snapshot_date
    )
) JOIN m USING (movie_id)
