SELECT 'before' AS filter_id, row_id FROM frame_rows WHERE happened_at::DATE < '2024-01-01'
UNION ALL SELECT 'after', row_id FROM frame_rows WHERE happened_at::DATE > '2024-12-31'
UNION ALL SELECT 'eq_month_first', row_id FROM frame_rows WHERE happened_at::DATE = '2024-03-01'
UNION ALL SELECT 'eq_day_first', row_id FROM frame_rows WHERE due_date = '2024-07-31'
