WITH per_row AS (
    SELECT row_id, tag, meta.key AS meta_key, meta.val AS val,
           tags[1] IS NOT DISTINCT FROM tag AS is_first, count(*) AS copies
    FROM (SELECT *, unnest(tags) AS tag FROM frame_rows)
    GROUP BY ALL
)
SELECT tag, meta_key, sum(copies)::BIGINT AS occurrences, count(*) AS row_count,
       count(*) FILTER (is_first) AS first_count, sum(val)::BIGINT AS val_total
FROM per_row
GROUP BY ALL
