SELECT row_id,
       format('You review {} entries.', category) AS system_prompt,
       format('Check {} x {} for {}, due {}. Note: {}', quantity, label, amount, due_date, note)
           AS user_prompt
FROM (SELECT row_id, coalesce(COLUMNS(* EXCLUDE row_id)::VARCHAR, 'None')
      FROM (SELECT row_id, category, quantity, label, amount, due_date, note FROM frame_rows))
