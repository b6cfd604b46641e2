WITH sources AS (
    SELECT DISTINCT run_id,
           source ->> '$.source_type' AS source_type,
           source ->> '$.dataframe_info.df_name' AS frame,
           source ->> '$.database_info.database_connector_id' AS connector_id,
           source ->> '$.database_info.database_type' AS kind,
           source ->> '$.database_info.database_name' AS db,
           source ->> '$.database_table_info.catalog_name' AS catalog_name,
           source ->> '$.database_table_info.schema_name' AS schema_name,
           source ->> '$.database_table_info.table_name' AS table_name
    FROM (SELECT run_id, try_cast(datasource AS JSON) AS source FROM cell_runs
          WHERE cell_kind = 'table')
),
quoted AS (
    SELECT *,
           '"' || replace(COLUMNS('^(db|database_name|schema_name|table_name)$'), '"', '""') || '"'
               AS 'quoted_\1'
    FROM sources LEFT JOIN connectors USING (connector_id)
)
SELECT run_id, source_type,
       'SELECT * FROM ' || CASE
           WHEN source_type = 'dataframe' THEN frame
           WHEN kind = 'bigquery' THEN schema_name || '.' || table_name
           WHEN kind = 'databricks'
               THEN coalesce(nullif(catalog_name, ''), db)
                    || '.' || schema_name || '.' || table_name
           WHEN kind = 'clickhouse' AND coalesce(schema_name, '') = '' THEN quoted_table_name
           WHEN kind IN ('postgres', 'clickhouse')
               THEN quoted_schema_name || '.' || quoted_table_name
           WHEN kind IS NOT NULL
               THEN if(kind = 'snowflake', quoted_database_name, quoted_db)
                    || '.' || quoted_schema_name || '.' || quoted_table_name
       END || ' LIMIT 1;' AS statement
FROM quoted
WHERE source_type IN ('dataframe', 'database_table')
