SELECT 'score_null' AS filter_id, row_id FROM frame_rows WHERE score IS NULL
UNION ALL SELECT 'digest_not_null', row_id FROM frame_rows WHERE digest IS NOT NULL
UNION ALL SELECT 'category_empty', row_id FROM frame_rows WHERE coalesce(category, '') = ''
UNION ALL SELECT 'note_not_empty', row_id FROM frame_rows WHERE note <> ''
UNION ALL SELECT 'active_true', row_id FROM frame_rows WHERE is_active
UNION ALL SELECT 'active_false', row_id FROM frame_rows WHERE NOT is_active
UNION ALL SELECT 'active_eq', row_id FROM frame_rows WHERE NOT is_active
