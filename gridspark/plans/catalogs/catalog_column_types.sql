WITH typed AS (
    SELECT DISTINCT connector_id, table_schema, table_name, column_name, engine,
           nullif(lower(data_type), '') AS t,
           regexp_replace(t, 'nullable\(|lowcardinality\(|\)', '', 'g') AS bare
    FROM catalog_columns JOIN connectors USING (connector_id)
    WHERE engine IN ('postgres', 'motherduck', 'databricks', 'snowflake', 'bigquery', 'clickhouse')
)
SELECT connector_id, table_schema, table_name, column_name,
       CASE
           WHEN t IS NULL THEN NULL
           WHEN engine IN ('snowflake', 'bigquery') THEN CASE
               WHEN t IN ('number', 'decimal', 'numeric', 'bignumeric', 'bigdecimal', 'int',
                          'int64', 'integer', 'bigint', 'smallint', 'tinyint', 'byteint', 'float',
                          'float4', 'float8', 'float64', 'double', 'double precision', 'real')
                   THEN 'NUMBER'
               WHEN t IN ('date', 'time', 'datetime', 'timestamp', 'timestamp_ltz', 'timestamp_ntz',
                          'timestamp_tz') THEN 'DATE'
               WHEN t IN ('bool', 'boolean') THEN 'BOOLEAN'
               ELSE 'STRING' END
           WHEN engine = 'clickhouse' THEN CASE
               WHEN regexp_full_match(bare, '(u?int|float|decimal)\d*') THEN 'NUMBER'
               WHEN regexp_matches(bare, 'date|time') THEN 'DATE'
               WHEN bare IN ('bool', 'boolean') THEN 'BOOLEAN'
               ELSE 'STRING' END
           WHEN regexp_matches(t, 'int|decimal|numeric|real|double|float')
               OR (engine = 'postgres' AND t LIKE '%serial%')
               OR (engine = 'databricks' AND regexp_matches(t, 'byte|short|long')) THEN 'NUMBER'
           WHEN regexp_matches(t, 'date|time') THEN 'DATE'
           WHEN t LIKE '%bool%' THEN 'BOOLEAN'
           ELSE 'STRING'
       END AS semantic_type
FROM typed
