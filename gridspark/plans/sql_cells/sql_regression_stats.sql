SELECT category, count(*) AS pair_count, covar_samp(quantity, score) AS covariance,
       CASE WHEN count(DISTINCT quantity) > 1 THEN regr_slope(score, quantity) END AS slope,
       CASE WHEN count(DISTINCT quantity) > 1 THEN regr_intercept(score, quantity) END AS intercept,
       CASE WHEN count(DISTINCT quantity) > 1 AND count(DISTINCT score) > 1
            THEN corr(quantity, score) END AS correlation
FROM frame_rows
WHERE quantity IS NOT NULL AND isfinite(score)
GROUP BY category
