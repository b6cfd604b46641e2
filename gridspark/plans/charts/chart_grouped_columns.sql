WITH marks AS (
    SELECT channel, coalesce(nullif(category, ''), 'Unnamed') AS color, avg(quantity) AS value
    FROM frame_rows
    WHERE channel IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (dense_rank() OVER (ORDER BY channel DESC) - 1)::INT AS x_position,
       (rank() OVER (PARTITION BY channel ORDER BY color DESC) - 1)::INT AS group_offset,
       if(color = 'hosting', '#112233',
          ['#713E5A', '#D57A66', '#6564A6', '#CBD20F', '#F1BB4F', '#22577A', '#63A375', '#E46B62']
              [(dense_rank() OVER (ORDER BY color) - 1) % 8 + 1]) AS color_hex
FROM marks
