SELECT row_id, entry_id, happened_at, amount,
       CASE WHEN loaded_at < '2024-04-01' THEN 1 WHEN loaded_at < '2024-10-01' THEN 2 ELSE 3
       END AS run_no
FROM frame_rows
