WITH marks AS (
    SELECT date_trunc('month', happened_at)::DATE AS month,
           coalesce(nullif(category, ''), 'Unnamed') AS color,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS value
    FROM frame_rows
    WHERE year(happened_at) = 2024
    GROUP BY ALL
)
SELECT *,
       (sum(value) OVER stack - value)::DECIMAL(22, 2) AS stack_start,
       (sum(value) OVER stack)::DECIMAL(22, 2) AS stack_end,
       ((dense_rank() OVER (ORDER BY color) - 1) % 8)::INT AS palette_index
FROM marks
WINDOW stack AS (PARTITION BY month, value < 0 ORDER BY color)
