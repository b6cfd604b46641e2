SELECT 'eq' AS filter_id, row_id FROM frame_rows WHERE amount = 19.99
UNION ALL SELECT 'gt', row_id FROM frame_rows WHERE isnan(score) OR score > 100
UNION ALL SELECT 'lt', row_id FROM frame_rows WHERE amount < -100
UNION ALL SELECT 'gte', row_id FROM frame_rows WHERE quantity >= 12.5
UNION ALL SELECT 'lte', row_id FROM frame_rows WHERE ratio <= 0
