WITH numbered AS (
    SELECT row_id, row_number() OVER (ORDER BY happened_at NULLS FIRST, row_id) - 1 AS original,
           count(*) OVER () AS total
    FROM frame_rows
),
remaining AS (
    SELECT 'remove' AS chart_id, * FROM numbered WHERE original NOT IN (5, 6, 702)
    UNION ALL SELECT 'keep', * FROM numbered WHERE original = 124 OR (total <= 124 AND original > 0)
)
SELECT chart_id, row_id, row_number() OVER (PARTITION BY chart_id ORDER BY original) - 1 AS position
FROM remaining
