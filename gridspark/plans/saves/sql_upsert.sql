SELECT entry_id, row_id, amount, loaded_at,
       CASE WHEN min(loaded_at) OVER entry >= '2024-10-01' THEN 'inserted'
            WHEN count(*) OVER entry > 1 THEN 'updated'
            ELSE 'kept' END AS change_kind
FROM frame_rows
WHERE entry_id IS NOT NULL
WINDOW entry AS (PARTITION BY entry_id)
QUALIFY row_number() OVER (entry ORDER BY loaded_at DESC, row_id DESC) = 1
