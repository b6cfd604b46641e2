SELECT 'eq' AS filter_id, row_id FROM frame_rows WHERE label = 'amber kiln'
UNION ALL
SELECT 'contains', row_id FROM frame_rows WHERE regexp_matches(label, '(kiln|loom) [AK]-1')
UNION ALL SELECT 'starts_with', row_id FROM frame_rows WHERE starts_with(label, 'größer')
UNION ALL SELECT 'ends_with', row_id FROM frame_rows WHERE ends_with(note, '50%')
