WITH scores AS (SELECT score FROM frame_rows WHERE isfinite(score)),
extent AS (
    SELECT min(score) AS low, max(score) AS high,
           coalesce(nullif(high - low, 0), nullif(abs(low), 0), 1) AS span
    FROM scores
),
grid AS (
    SELECT 10 ** (round(log10(span)) - 1) AS guess,
           if(ceil(span / guess) > 10, guess * 10, guess) AS power,
           if(span / (power / 5) <= 10, power / 5, power) AS fifth,
           if(span / (fifth / 2) <= 10, fifth / 2, fifth) AS step,
           greatest(ceil(high / step) - 1, floor(low / step)) AS last_multiple
    FROM extent
),
bins AS (
    SELECT least(floor(score / step), last_multiple) * step + 0 AS bin_start,
           bin_start + step AS bin_end
    FROM scores, grid
)
SELECT bin_start, bin_end,
       printf('[%g, %g)', if(bin_start = 0, 0, bin_start), bin_end) AS bin_label,
       count(*) AS row_count
FROM bins
GROUP BY ALL
