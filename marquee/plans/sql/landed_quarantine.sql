SELECT response_id, endpoint, page, fetched_at, status,
       CASE WHEN status <> 200 THEN 'status'
            WHEN body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
            WHEN endpoint = 'movie/popular' AND coalesce(json_type(body, '$.results'), 'NULL') <> 'ARRAY' THEN 'no_results'
       END AS problem
FROM (SELECT DISTINCT * FROM page_response)
WHERE problem IS NOT NULL
