WITH taken AS (FROM frame_rows WHERE happened_at IS NOT NULL AND isfinite(score)),
extent AS (
    SELECT min(score) AS low, max(score) AS high,
           coalesce(nullif(high - low, 0), nullif(abs(low), 0), 1) AS span
    FROM taken
),
grid AS (
    SELECT 10 ** (round(log10(span)) - 1) AS guess,
           if(ceil(span / guess) > 5, guess * 10, guess) AS power,
           if(span / (power / 5) <= 5, power / 5, power) AS fifth,
           if(span / (fifth / 2) <= 5, fifth / 2, fifth) AS step,
           floor(low / step) AS first_multiple,
           greatest(ceil(high / step) - 1, first_multiple) AS last_multiple
    FROM extent
),
binned AS (SELECT *, least(floor(score / step), last_multiple) AS multiple FROM taken, grid)
SELECT channel, (multiple - first_multiple)::INT AS bin_no,
       date_trunc('quarter', happened_at)::DATE AS quarter,
       multiple * step AS bin_start, (multiple + 1) * step AS bin_end,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS value
FROM binned
GROUP BY ALL
