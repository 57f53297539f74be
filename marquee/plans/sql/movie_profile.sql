WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC NULLS FIRST) AS daily_rank FROM f
)
SELECT r.movie_id, m.title, min(r.snapshot_date) AS first_seen, max(r.snapshot_date) AS last_seen,
       CAST(count(*) AS BIGINT) AS days_tracked, CAST(min(r.daily_rank) AS BIGINT) AS best_rank,
       arg_max_null(r.popularity, r.snapshot_date) AS latest_popularity,
       arg_max_null(r.vote_count, r.snapshot_date) AS latest_vote_count
FROM ranked r LEFT JOIN m ON r.movie_id = m.movie_id
GROUP BY r.movie_id, m.title
