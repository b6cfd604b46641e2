WITH opened AS (
    SELECT connector_id, folder,
           regexp_extract_all(concat_ws('/', bucket_name, path_prefix, folder), '[^/]+') AS above
    FROM connectors, (VALUES (''), ('raw'), ('raw/invoices')) folders(folder)
    WHERE bucket_name IS NOT NULL
), inside AS (
    SELECT connector_id, folder, size_bytes, modified_at,
           regexp_extract_all(object_key, '[^/]+') AS segments,
           segments[len(above) + 1] AS name,
           len(segments) = len(above) + 1 AND NOT ends_with(object_key, '/') AS is_file
    FROM opened JOIN bucket_objects USING (connector_id)
    WHERE segments[:len(above)] = above AND name IS NOT NULL
)
SELECT connector_id, folder, name, if(is_file, 'file', 'directory') AS node_type,
       ltrim(folder || '/' || name, '/') AS path,
       max(size_bytes) FILTER (is_file) AS size_bytes,
       max(modified_at) FILTER (is_file) AS modified_at
FROM inside
GROUP BY ALL
