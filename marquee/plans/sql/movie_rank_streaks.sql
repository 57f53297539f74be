WITH seen AS (
    SELECT movie_id, snapshot_date,
           rank() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC NULLS FIRST) <= 10 AS in_top
    FROM f
), numbered AS (
    -- Within a run, a movie's number among all its rows and among its top-ten rows grow together.
    SELECT movie_id, snapshot_date, in_top,
           row_number() OVER (PARTITION BY movie_id ORDER BY snapshot_date)
           - row_number() OVER (PARTITION BY movie_id, in_top ORDER BY snapshot_date) AS run
    FROM seen
), streaks AS (
    SELECT movie_id, count(*) AS longest_streak, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end
    FROM numbered WHERE in_top GROUP BY movie_id, run
)
SELECT movie_id, title, longest_streak, streak_start, streak_end
FROM streaks JOIN m USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY longest_streak DESC, streak_start) = 1
