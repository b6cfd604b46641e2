WITH objects AS (
    SELECT *, rtrim(path_prefix, '/') AS prefix,
           if(starts_with(object_key, bucket_name || '/'),
              object_key[length(bucket_name) + 2:], object_key) AS in_bucket,
           [part FOR part IN split(
               if(starts_with(in_bucket, prefix), in_bucket[length(prefix) + 1:], in_bucket), '/'
           ) IF part <> ''] AS segments
    FROM bucket_objects JOIN connectors USING (connector_id)
    WHERE bucket_name IS NOT NULL
),
nodes AS (
    SELECT connector_id, segments, 'file' AS node_type,
           max(size_bytes) AS size_bytes, max(modified_at) AS modified_at
    FROM objects
    WHERE len(segments) > 0 AND NOT ends_with(object_key, '/')
    GROUP BY ALL
    UNION
    SELECT connector_id, segments[:kept], 'directory', NULL, NULL
    FROM (SELECT *, unnest(range(1, len(segments) + ends_with(object_key, '/')::INT)) AS kept
          FROM objects)
),
identified AS (
    SELECT *, array_to_string(segments, '/') AS path,
           sha1(unhex(replace(try_cast(connector_id AS UUID)::VARCHAR, '-', '')) || encode(path))
               AS h,
           (h[:12] || '5' || h[14:16] || '89ab'[('0x' || h[17])::INT % 4 + 1] || h[18:32])
               ::UUID::VARCHAR AS id
    FROM nodes
)
SELECT node.connector_id, node.path, node.node_type, node.segments[-1] AS name,
       (len(node.segments) - 1)::INT AS depth, node.id AS node_id, parent.id AS parent_id,
       node.size_bytes, node.modified_at
FROM identified node
LEFT JOIN (FROM identified WHERE node_type = 'directory') parent
       ON parent.connector_id = node.connector_id AND parent.segments = node.segments[:-2]
