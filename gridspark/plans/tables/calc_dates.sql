SELECT 'c1' AS calc_id, 'Earliest date' AS calculation_type,
       min(happened_at)::DATE::VARCHAR AS value, false AS failed, NULL::VARCHAR AS error
FROM frame_rows
UNION ALL SELECT 'c2', 'Latest date', max(happened_at)::DATE::VARCHAR, false, NULL FROM frame_rows
UNION ALL
SELECT 'c3', 'Date range', min(due_date) || ' - ' || max(due_date), false, NULL FROM frame_rows
UNION ALL SELECT 'c4', 'None', NULL, false, NULL
UNION ALL SELECT 'c5', 'Earliest date', NULL, true, 'Earliest date does not apply to array<string>'
