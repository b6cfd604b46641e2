SELECT *, (SELECT count(*) FROM frame_rows) AS rows_written
FROM (
    SELECT 0 AS position, 'string' AS category, 'decimal(12,2)' AS amount, 'int' AS quantity,
           'boolean' AS is_active, 'date' AS due_date
    UNION ALL
    SELECT (row_number() OVER (ORDER BY row_id))::INT AS position, category, amount::VARCHAR,
           quantity::VARCHAR, is_active::VARCHAR, due_date::VARCHAR
    FROM frame_rows
    QUALIFY position <= 19
)
