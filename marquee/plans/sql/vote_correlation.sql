SELECT CAST(round(CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END, 4) AS DOUBLE) AS vote_count_vs_avg_correlation
FROM (
    SELECT regr_sxy(CAST(vote_average AS DOUBLE), CAST(vote_count AS DOUBLE)) AS sxy,
           regr_sxx(CAST(vote_average AS DOUBLE), CAST(vote_count AS DOUBLE)) AS sxx,
           regr_syy(CAST(vote_average AS DOUBLE), CAST(vote_count AS DOUBLE)) AS syy
    FROM f
)
