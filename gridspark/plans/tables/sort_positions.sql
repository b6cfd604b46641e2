SELECT row_id,
       row_number() OVER (ORDER BY score DESC NULLS FIRST, row_id) - 1 AS score_position,
       row_number() OVER (ORDER BY label NULLS FIRST, row_id) - 1 AS label_position
FROM frame_rows
