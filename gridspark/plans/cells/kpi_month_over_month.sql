WITH months AS (
    SELECT account_id,
           coalesce(sum(amount) FILTER (month(happened_at) = 12), 0)::DECIMAL(22, 2) AS main_value,
           coalesce(sum(amount) FILTER (month(happened_at) = 11), 0)::DECIMAL(22, 2)
               AS compare_value
    FROM frame_rows
    WHERE account_id IS NOT NULL AND year(happened_at) = 2024 AND month(happened_at) >= 11
    GROUP BY ALL
)
SELECT *,
       if(main_value < 0, '-', '') || format('{:,}', trunc(abs(main_value))::BIGINT)
           || replace(right(main_value::VARCHAR, 3), '.00', '') AS formatted_value,
       main_value - compare_value AS absolute_change,
       absolute_change / nullif(compare_value, 0) AS relative_change,
       ['down', 'none', 'up'][sign(absolute_change) + 2] AS direction
FROM months
