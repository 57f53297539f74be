SELECT genre_id, genre_name, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen,
       CAST(count(DISTINCT id) AS BIGINT) AS documents
FROM (
    SELECT id, pulled_at, CAST(e.id AS INTEGER) AS genre_id, CAST(e.name AS VARCHAR) AS genre_name
    FROM (SELECT id, pulled_at, unnest(from_json(json_extract(raw_payload, '$.genres'), '[{"id":"INTEGER","name":"VARCHAR"}]')) AS e
          FROM genre_raw)
)
GROUP BY genre_id, genre_name
