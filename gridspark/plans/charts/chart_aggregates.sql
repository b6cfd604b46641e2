SELECT account_id,
       count(*) AS row_count,
       count(valid) AS valid_count,
       count(*) - count(score) AS missing_count,
       count(DISTINCT score) + least(missing_count, 1) AS distinct_count,
       coalesce(sum(valid), 0) AS sum_value,
       if(bool_or(valid = 0), 0, product(valid)) AS product,
       avg(valid) AS mean_value,
       min(valid) AS min_value,
       max(valid) AS max_value,
       quantile_cont(valid, 0.25) AS q1,
       median(valid) AS median,
       quantile_cont(valid, 0.75) AS q3,
       var_samp(valid) AS variance_sample,
       var_pop(valid) AS variance_population,
       stddev_samp(valid) AS stdev_sample,
       stddev_pop(valid) AS stdev_population,
       stddev_samp(valid) / sqrt(count(valid)) AS stderr
FROM (SELECT *, if(isnan(score), NULL, score) AS valid FROM frame_rows)
WHERE account_id IS NOT NULL
GROUP BY account_id
