WITH marks AS (
    SELECT date_trunc('quarter', due_date)::DATE AS quarter,
           coalesce(nullif(channel, ''), 'Unnamed') AS color,
           coalesce(sum(quantity), 0)::BIGINT AS value
    FROM frame_rows
    WHERE due_date IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT 'per_color' AS label_mode, *,
           sum(value) OVER (PARTITION BY quarter, value < 0 ORDER BY color) - value / 2
               AS label_position
    FROM marks
    UNION ALL
    SELECT 'total', quarter, NULL, sum(value)::BIGINT, sum(value) / 2 FROM marks GROUP BY quarter
)
SELECT *, format('{:,}.0', value) AS label FROM placed
