WITH kept AS (
    SELECT row_id, category, amount, count(*) OVER () AS total_rows,
           row_number() OVER (ORDER BY category DESC NULLS FIRST, row_id) - 1 AS by_category,
           row_number() OVER (ORDER BY row_id) - 1 AS by_row
    FROM frame_rows
    WHERE amount IS NOT NULL
), placed AS (
    SELECT 'middle' AS page, by_category AS position, total_rows // 2 AS start, * FROM kept
    UNION ALL SELECT 'last', by_category, greatest(total_rows - 4, 0), * FROM kept
    UNION ALL SELECT 'unsorted', by_row, total_rows // 2, * FROM kept
)
SELECT page, position, row_id, category, amount, total_rows
FROM placed
WHERE position BETWEEN start AND start + 9
