SELECT row_id, category, channel, quantity, due_date
FROM frame_rows
WHERE (((category = 'travel' OR channel = 'store') AND quantity >= 5) OR score < 20)
  AND due_date IS NOT NULL
