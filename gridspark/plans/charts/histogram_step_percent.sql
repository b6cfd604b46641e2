WITH bins AS (
    SELECT least(floor(amount / 50),
                 greatest(ceil(max(amount) OVER () / 50) - 1, floor(min(amount) OVER () / 50))
           )::BIGINT * 50 AS bin_start
    FROM frame_rows
    WHERE amount IS NOT NULL
)
SELECT bin_start, bin_start + 50 AS bin_end, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share
FROM bins
GROUP BY bin_start
