WITH totals AS (
    SELECT account_id, account_name, count(*) AS row_count,
           sum(amount)::DECIMAL(22, 2) AS total_amount
    FROM frame_rows JOIN accounts USING (account_id)
    WHERE happened_at >= '2024-03-01' AND tier <> 'free'
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT row_number() OVER (ORDER BY total_amount DESC NULLS FIRST, account_id) - 1 AS position,
       *, count(*) OVER () AS total_rows
FROM totals
QUALIFY position < 10
