SELECT movie_id,
       CASE WHEN overview IS NULL OR length(overview) = 0 THEN ''
            WHEN length(overview) <= 160 THEN overview
            ELSE regexp_replace(substring(overview, 1, 160), ' [^ ]*$', '') || '…' END AS snippet
FROM m
