SELECT grouping(channel, category, is_active)::INT AS grouping_mask, channel, category, is_active,
       count(*) AS row_count, count(DISTINCT account_id) AS account_count,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM frame_rows
GROUP BY CUBE (channel, category, is_active)
