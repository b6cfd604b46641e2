SELECT row_id, category, amount, is_active, happened_at, due_date, note
FROM frame_rows
WHERE amount > 0
