WITH new_columns AS (
    SELECT request_id, engine, generate_subscripts(frame_columns, 1) - 1 AS position,
           unnest(frame_columns, recursive := true),
           list_position(['postgres', 'bigquery', 'snowflake', 'clickhouse', 'databricks'], engine)
               AS choice
    FROM save_requests JOIN connectors USING (connector_id)
    WHERE table_is_new
)
SELECT request_id, position::INT AS position, engine, name AS column_name,
       split_part(CASE
           WHEN dtype IN ('int8', 'int16') THEN 'SMALLINT/INT64/NUMBER/Int16/BIGINT'
           WHEN dtype = 'int32' THEN 'INTEGER/INT64/NUMBER/Int32/BIGINT'
           WHEN dtype = 'int64' THEN 'BIGINT/INT64/NUMBER/Int64/BIGINT'
           WHEN dtype = 'float32' THEN 'REAL/FLOAT64/FLOAT/Float32/DOUBLE'
           WHEN dtype = 'float64' THEN 'DOUBLE PRECISION/FLOAT64/FLOAT/Float64/DOUBLE'
           WHEN dtype = 'boolean' THEN 'BOOLEAN/BOOL/BOOLEAN/UInt8/BOOLEAN'
           WHEN dtype = 'date' THEN 'DATE/DATE/DATE/Date/DATE'
           WHEN dtype = 'datetime'
               THEN 'TIMESTAMP WITH TIME ZONE/TIMESTAMP/TIMESTAMP/DateTime/TIMESTAMP'
           WHEN dtype = 'time' THEN 'TIME/STRING/VARCHAR/String/TIMESTAMP'
           WHEN dtype = 'binary' THEN 'BYTEA/STRING/VARCHAR/String/BINARY'
           WHEN regexp_full_match(dtype, 'decimal\(\d+,\d+\)')
               THEN upper(dtype) || '/STRING/VARCHAR/String/DECIMAL(38, 18)'
           WHEN dtype IN ('list', 'struct') THEN 'JSONB/STRING/VARCHAR/String/STRING'
           ELSE 'TEXT/STRING/VARCHAR/String/STRING'
       END, '/', choice) AS column_type
FROM new_columns
WHERE choice IS NOT NULL
