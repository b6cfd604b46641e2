WITH requests AS (
    SELECT DISTINCT run_id,
           source ->> '$.file_info.connector_info.connector_id' AS connector_id,
           trim(coalesce(nullif(source ->> '$.file_info.file_id', ''),
                         source ->> '$.file_info.file_name', ''), '/') AS path
    FROM (SELECT run_id, try_cast(datasource AS JSON) AS source FROM cell_runs)
    WHERE (source ->> '$.source_type') = 'file'
      AND (source ->> '$.file_info.connector_info.connector_type') = 's3bucket'
),
located AS (
    SELECT *, rtrim(endpoint_url, '/') AS endpoint,
           concat_ws('/', nullif(rtrim(path_prefix, '/'), ''), nullif(path, '')) AS inner_key,
           bucket_name || '/' || inner_key AS object_key
    FROM requests JOIN connectors USING (connector_id)
    WHERE bucket_name IS NOT NULL
)
SELECT run_id, object_key,
       if(NOT virtual_hosted, endpoint || '/' || object_key,
          regexp_replace(endpoint, '://', '://' || bucket_name || '.') || '/' || inner_key) AS url,
       listed.object_key IS NOT NULL AS found, size_bytes,
       found AND coalesce(size_bytes, 0) < 104857600 AS previewable
FROM located
LEFT JOIN (SELECT DISTINCT * FROM bucket_objects) listed USING (connector_id, object_key)
