WITH texts AS (
    SELECT 'amount_text' AS column_name, amount_text AS text FROM sheet_rows
    UNION ALL SELECT 'blank_text', blank_text FROM sheet_rows
),
numbers AS (
    SELECT 'amount' AS column_name, amount::DOUBLE AS x FROM frame_rows
    UNION ALL SELECT 'quantity', quantity FROM frame_rows
    UNION ALL SELECT 'score', score FROM frame_rows
    UNION ALL
    SELECT column_name,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN text::DOUBLE END
    FROM texts
),
modes AS (
    SELECT column_name, x AS most_frequent
    FROM numbers WHERE x IS NOT NULL
    GROUP BY column_name, x
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x) = 1
),
totals AS (
    SELECT column_name, coalesce(sum(x), 0) AS total, avg(x) AS mean, count(x) AS n,
           list(x ORDER BY x) AS ranked,
           min(x) FILTER (NOT isnan(x)) AS low, max(x) FILTER (NOT isnan(x)) AS high
    FROM numbers
    GROUP BY column_name
),
exact AS (
    SELECT column_name, total AS sum_value, mean AS mean_value,
           (ranked[(n + 1) // 2] + ranked[n // 2 + 1]) / 2 AS median_value,
           most_frequent AS mode_value, low AS min_value, high AS max_value,
           high - low AS range_value
    FROM totals LEFT JOIN modes USING (column_name)
)
SELECT column_name, printf('%.2f', COLUMNS('_value$'))::DOUBLE FROM exact
