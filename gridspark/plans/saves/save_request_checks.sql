WITH requests AS (
    SELECT *,
           CASE run_context WHEN 'logic' THEN 'edit_mode' WHEN 'scheduled' THEN 'scheduled_runs'
                WHEN 'webhook' THEN 'webhook_runs' ELSE 'unknown_run_context' END AS context,
           coalesce([item.name FOR item IN frame_columns], []) AS offered
    FROM save_requests
),
matched AS (
    SELECT request_id,
           list(column_name ORDER BY ordinal_position, column_name)
               FILTER (NOT is_nullable AND NOT list_contains(offered, column_name)) AS lacking,
           count(*) FILTER (list_contains(offered, column_name)) AS shared
    FROM requests
    SEMI JOIN catalog_tables USING (connector_id, table_schema, table_name)
    LEFT JOIN (SELECT DISTINCT * FROM catalog_columns)
        USING (connector_id, table_schema, table_name)
    GROUP BY request_id
)
SELECT request_id, context,
       CASE WHEN NOT list_contains(coalesce(run_settings, []), context) THEN 'skipped'
            WHEN coalesce(write_mode, '') NOT IN ('append', 'overwrite') THEN 'bad_mode'
            WHEN shared IS NULL THEN if(table_is_new AND len(offered) > 0, 'create', 'no_table')
            WHEN lacking IS NOT NULL THEN 'missing_columns'
            WHEN coalesce(row_count, 0) = 0 OR shared = 0 THEN 'nothing_to_write'
            ELSE write_mode END AS outcome,
       if(outcome = 'missing_columns', lacking, []) AS missing,
       if(outcome IN ('create', 'append', 'overwrite'), coalesce(row_count, 0), 0) AS rows_to_write
FROM requests LEFT JOIN matched USING (request_id)
