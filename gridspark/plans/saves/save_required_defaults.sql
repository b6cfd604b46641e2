SELECT row_id,
       if(channel IN ('api', 'store'), channel, 'web') AS channel,
       coalesce(label, '') AS label,
       coalesce(quantity, 0)::BIGINT AS quantity,
       coalesce(score, 0) AS score,
       coalesce(is_active, false) AS is_active,
       coalesce(happened_at, TIMESTAMP '2025-02-01 12:00:00') AS happened_at,
       coalesce(due_date, DATE '2025-02-01') AS due_date,
       coalesce(lower(hex(digest)), '') AS digest
FROM frame_rows
