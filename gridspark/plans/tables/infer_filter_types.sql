WITH described AS (
    SELECT 'frame_rows' AS source, column_name, column_type FROM (DESCRIBE frame_rows)
    UNION ALL SELECT 'sheet_rows', column_name, column_type FROM (DESCRIBE sheet_rows)
),
texts AS (
    SELECT 'frame_rows' AS source, *
    FROM (UNPIVOT (SELECT row_id, category, channel, label, props, note FROM frame_rows)
          ON COLUMNS(* EXCLUDE row_id))
    UNION ALL
    SELECT 'sheet_rows', *
    FROM (UNPIVOT (SELECT * EXCLUDE batch_id FROM sheet_rows) ON COLUMNS(* EXCLUDE row_id))
),
first_five AS (
    FROM texts QUALIFY row_number() OVER (PARTITION BY source, name ORDER BY row_id) <= 5
),
lookalikes AS (
    SELECT DISTINCT source, name AS column_name, true AS looks_like_date
    FROM first_five
    WHERE regexp_matches(value, '^(\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}-\d{1,2}-\d{4}'
                                || '|[A-Za-z]{3,9} \d{1,2},? \d{4})')
)
SELECT source, column_name,
       CASE WHEN column_type = 'BOOLEAN' THEN 'boolean'
            WHEN regexp_matches(column_type, '^(BIGINT|INTEGER|DOUBLE|DECIMAL)') THEN 'number'
            WHEN column_type IN ('DATE', 'TIMESTAMP') OR looks_like_date THEN 'date'
            ELSE 'string' END AS filter_type
FROM described LEFT JOIN lookalikes USING (source, column_name)
