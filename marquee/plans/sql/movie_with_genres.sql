SELECT movie_id, title, release_date, coalesce(names, [CAST(NULL AS VARCHAR)]) AS genres
FROM m
LEFT JOIN (
    SELECT movie_id, list(name ORDER BY name NULLS LAST) AS names
    FROM (SELECT movie_id, (SELECT genre_name FROM g WHERE g.genre_id = b.genre_id) AS name FROM b)
    GROUP BY movie_id
) USING (movie_id)
