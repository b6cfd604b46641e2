SELECT due_date AS day,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_sum,
       avg(quantity) AS quantity_mean,
       max(score) FILTER (NOT isnan(score)) AS score_max,
       count(DISTINCT [account_id]) AS color_value
FROM frame_rows
WHERE due_date IS NOT NULL
GROUP BY ALL
