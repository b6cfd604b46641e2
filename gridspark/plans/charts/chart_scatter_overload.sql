SELECT row_id, score AS x, amount AS y, coalesce(nullif(channel, ''), 'Unnamed') AS color,
       quantity, due_date,
       if(count(*) OVER () * 6 > 50000, 'OVERLOADED', 'SUCCESS') AS status,
       count(*) OVER () AS total_points
FROM frame_rows
WHERE NOT isnan(score)
ORDER BY row_id
LIMIT 8333
