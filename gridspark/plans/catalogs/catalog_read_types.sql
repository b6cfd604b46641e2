WITH typed AS (
    SELECT DISTINCT connector_id, table_schema, table_name, column_name, engine,
           lower(coalesce(data_type, '')) AS t
    FROM catalog_columns JOIN connectors USING (connector_id)
    WHERE engine IN ('postgres', 'databricks')
)
SELECT connector_id, table_schema, table_name, column_name,
       CASE
           WHEN engine = 'postgres' THEN CASE
               WHEN regexp_matches(t, 'json|uuid') THEN 'string'
               WHEN regexp_matches(t, 'bytea|blob') THEN 'binary'
               WHEN list_has_any(regexp_extract_all(t, '\w+'), [
                   'smallint', 'integer', 'bigint', 'int', 'int2', 'int4', 'int8',
                   'serial', 'smallserial', 'bigserial']) THEN 'bigint'
               WHEN regexp_matches(t, 'numeric|decimal|double|real|float') THEN 'double'
               WHEN t LIKE '%bool%' THEN 'boolean' END
           WHEN t IN ('boolean', 'date', 'time') THEN t
           WHEN t IN ('tinyint', 'byte') THEN 'tinyint'
           WHEN t IN ('smallint', 'short') THEN 'smallint'
           WHEN t IN ('int', 'integer') THEN 'int'
           WHEN t IN ('bigint', 'long') THEN 'bigint'
           WHEN t IN ('float', 'real', 'float4') THEN 'float'
           WHEN t IN ('double', 'float8') THEN 'double'
           WHEN t IN ('timestamp', 'timestamp_ntz', 'timestamp_ltz', 'timestamp_tz')
               THEN 'timestamp'
           WHEN t IN ('binary', 'varbinary') THEN 'binary'
           WHEN regexp_full_match(t, 'decimal\(\d+ *, *\d+\)') THEN replace(t, ' ', '')
           WHEN t LIKE 'decimal%' OR t LIKE 'numeric%' THEN 'decimal(38,18)'
           ELSE 'string'
       END AS read_type
FROM typed
