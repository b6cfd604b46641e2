SELECT date_trunc('month', happened_at)::DATE AS month, channel,
       count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM frame_rows
WHERE is_active AND happened_at >= '2024-04-01'
GROUP BY ALL
