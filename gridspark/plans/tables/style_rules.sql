WITH matches AS (
    SELECT row_id,
           [coalesce(amount < 0, false),
            coalesce((score > 90 OR score < 10) AND is_active, false),
            coalesce(category, '') = ''] AS matched
    FROM frame_rows
)
SELECT row_id,
       list_where(['loss', 'extreme', 'blank'], matched) AS rule_ids,
       list_where(['#FF8787', '#FFE066', '#FFFFFF'], matched) AS colors
FROM matches
