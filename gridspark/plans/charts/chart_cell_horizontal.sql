WITH marks AS (
    SELECT channel, coalesce(nullif(category, ''), 'Unnamed') AS color,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS value
    FROM frame_rows
    WHERE channel IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, abs(value) / nullif(sum(abs(value)) OVER (PARTITION BY channel), 0) AS share
    FROM marks
)
SELECT *, sum(share) OVER bar - share AS stack_start, sum(share) OVER bar AS stack_end
FROM shares
WINDOW bar AS (PARTITION BY channel ORDER BY color)
