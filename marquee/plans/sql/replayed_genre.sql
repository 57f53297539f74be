SELECT genre_id, genre_name
FROM (
    SELECT CAST(e.id AS INTEGER) AS genre_id, CAST(e.name AS VARCHAR) AS genre_name,
           row_number() OVER (PARTITION BY e.id ORDER BY pulled_at DESC, id DESC) AS rn
    FROM (
        SELECT id, pulled_at, unnest(from_json(json_extract(raw_payload, '$.genres'), '[{"id":"INTEGER","name":"VARCHAR"}]')) AS e
        FROM (SELECT *, row_number() OVER (PARTITION BY CAST(pulled_at AS DATE) ORDER BY pulled_at DESC, id DESC) AS day_rn FROM genre_raw)
        WHERE day_rn = 1
    )
    WHERE e.id IS NOT NULL
) WHERE rn = 1
