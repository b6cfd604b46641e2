WITH kept AS (
    FROM frame_rows WHERE channel IN ('web', 'api') AND quantity >= 2 AND amount IS NOT NULL
)
SELECT row_number() OVER (ORDER BY amount DESC, row_id) - 1 AS position,
       row_id, category, amount,
       CASE WHEN score > 75 THEN '#FFD8A8' END AS style_color,
       count(*) OVER () AS total_rows,
       (sum(amount) OVER ())::DECIMAL(22, 2) AS amount_sum,
       (SELECT count(*) FROM (SELECT DISTINCT account_id FROM kept)) AS unique_accounts
FROM kept
QUALIFY position BETWEEN 20 AND 29
