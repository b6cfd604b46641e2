SELECT connector_id,
       coalesce(content_type,
                CASE regexp_extract(regexp_replace(lower(object_key), '\.gz$', ''),
                                    '\.([^./]*)$', 1)
                    WHEN 'csv' THEN 'text/csv'
                    WHEN 'tsv' THEN 'text/tab-separated-values'
                    WHEN 'txt' THEN 'text/plain'
                    WHEN 'json' THEN 'application/json'
                    WHEN 'pdf' THEN 'application/pdf'
                    WHEN 'png' THEN 'image/png'
                    WHEN 'xlsx'
                        THEN 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet'
                    WHEN 'parquet' THEN 'application/vnd.apache.parquet'
                    WHEN 'avro' THEN 'application/avro'
                    WHEN 'feather' THEN 'application/vnd.apache.arrow.file'
                    WHEN 'arrow' THEN 'application/vnd.apache.arrow.file'
                    WHEN 'gpkg' THEN 'application/geopackage+sqlite3'
                    WHEN 'geojson' THEN 'application/geo+json'
                    WHEN 'shp' THEN 'application/x-shapefile'
                    WHEN 'kml' THEN 'application/vnd.google-earth.kml+xml'
                    WHEN 'kmz' THEN 'application/vnd.google-earth.kmz'
                END) AS mime_type,
       count(*) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM (SELECT DISTINCT * FROM bucket_objects WHERE NOT ends_with(object_key, '/'))
GROUP BY ALL
