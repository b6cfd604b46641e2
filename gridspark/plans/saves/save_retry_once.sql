SELECT CASE WHEN loaded_at < '2024-05-01' THEN 'a' WHEN loaded_at < '2024-10-01' THEN 'b' ELSE 'c'
       END AS token,
       count(*) AS row_count, count(DISTINCT row_id) AS distinct_rows,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM frame_rows
GROUP BY ALL
