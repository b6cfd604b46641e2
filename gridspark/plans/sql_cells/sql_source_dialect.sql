WITH shown AS (
    SELECT report_id, cell_kind, max(requested_at) AS shown_at
    FROM cell_runs
    WHERE cell_kind <> 'sql'
    GROUP BY report_id, cell_kind, requested_at::DATE
),
ages AS (
    SELECT shown.report_id, shown.cell_kind, shown_at,
           shown_at::DATE - max(requested_at)::DATE AS days
    FROM shown JOIN cell_runs ran ON ran.report_id = shown.report_id AND requested_at <= shown_at
    WHERE ran.cell_kind = 'sql'
    GROUP BY shown.report_id, shown.cell_kind, shown_at
)
SELECT report_id, strftime(shown_at, '%Y-%m') AS month,
       max(days) FILTER (cell_kind = 'kpi') AS kpi_days,
       max(days) FILTER (cell_kind = 'prompt') AS prompt_days,
       max(days) FILTER (cell_kind = 'table') AS table_days,
       max(days) FILTER (cell_kind = 'text') AS text_days
FROM ages
GROUP BY ALL
