WITH slices AS (
    SELECT coalesce(nullif(category, ''), 'Unnamed') AS slice,
           count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS value
    FROM frame_rows
    GROUP BY ALL
),
shares AS (
    SELECT slice, row_count, row_count / sum(row_count) OVER () AS count_share,
           value, value / nullif(sum(value) OVER (), 0) AS share
    FROM slices
)
SELECT *,
       2 * pi() * (sum(share) OVER (ORDER BY slice) - share) AS start_angle,
       2 * pi() * sum(share) OVER (ORDER BY slice) AS end_angle
FROM shares
