WITH databases AS (
    SELECT connector_id, engine, coalesce(database_name, '') AS db
    FROM connectors
    WHERE engine IN ('postgres', 'snowflake', 'bigquery', 'clickhouse', 'databricks', 'motherduck')
),
shown AS (
    SELECT DISTINCT *
    FROM catalog_tables JOIN databases USING (connector_id)
    WHERE table_schema NOT IN
              ('information_schema', 'INFORMATION_SCHEMA', 'pg_catalog', 'pg_toast', 'system')
      AND (engine = 'bigquery' OR [connector_id, table_schema, table_name] IN
              (SELECT [connector_id, table_schema, table_name] FROM catalog_columns))
),
nodes(connector_id, node_type, names, data_type, description) AS (
    SELECT connector_id, 'DATABASE', [db], NULL, NULL FROM databases
    UNION SELECT connector_id, 'SCHEMA', [db, table_schema], NULL, NULL FROM shown
    UNION
    SELECT connector_id,
           if(table_type IN ('VIEW', 'MATERIALIZED VIEW', 'View', 'MaterializedView', 'LiveView'),
              'VIEW', 'TABLE'),
           [db, table_schema, table_name], NULL, description
    FROM shown
    UNION
    SELECT connector_id, 'COLUMN', [db, table_schema, table_name, column_name], data_type,
           catalog_columns.description
    FROM shown JOIN catalog_columns USING (connector_id, table_schema, table_name)
),
identified AS (
    SELECT *,
           sha1(unhex('6f1d3c528a474f0b9b632d5c7e90a1b4') || encode(to_json(names) || connector_id))
               AS h,
           (h[:12] || '5' || h[14:16] || '89ab'[('0x' || h[17])::INT % 4 + 1] || h[18:32])
               ::UUID::VARCHAR AS id
    FROM nodes
)
SELECT node.connector_id, (len(node.names) - 1)::INT AS level, node.node_type,
       node.names[-1] AS name,
       array_to_string(node.names, '/') AS path, array_to_string(parent.names, '/') AS parent_path,
       nullif(node.data_type, '') AS data_type, nullif(node.description, '') AS description,
       node.id AS node_id, parent.id AS parent_id
FROM identified node
LEFT JOIN identified parent
       ON parent.connector_id = node.connector_id AND parent.names = node.names[:-2]
