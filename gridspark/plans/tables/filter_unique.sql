WITH single_entries AS (
    FROM frame_rows WHERE is_active QUALIFY count(entry_id) OVER (PARTITION BY entry_id) = 1
)
SELECT row_id, entry_id, label
FROM single_entries
QUALIFY count(label) OVER (PARTITION BY label) = 1
