WITH objects AS (
    SELECT DISTINCT 's3bucket' AS source, connector_id, 'file' AS node_type,
           split(object_key, '/')[-1] AS name, object_key AS path
    FROM bucket_objects
),
prefixes AS (
    SELECT split(file_path, '/') AS segments, unnest(range(1, least(len(segments), 4) + 1)) AS kept
    FROM uploads
)
FROM objects
WHERE name ILIKE '%report%'
QUALIFY row_number() OVER (PARTITION BY connector_id ORDER BY path) <= 50
UNION
SELECT 'runtime', NULL, if(kept = len(segments), 'file', 'directory'), segments[kept],
       '/' || array_to_string(segments[:kept], '/')
FROM prefixes
WHERE segments[kept] ILIKE '%report%'
UNION
SELECT 'database', connector_id, 'table', table_name, table_schema || '/' || table_name
FROM catalog_tables
WHERE table_name ILIKE '%report%'
