SELECT row_id, account_id,
       row_number() OVER in_time AS sequence_no,
       lag(amount) OVER in_time AS previous_amount,
       (sum(amount) OVER in_time)::DECIMAL(22, 2) AS running_total,
       (sum(amount) OVER (in_time ROWS 2 PRECEDING))::DECIMAL(22, 2) AS last_three_total,
       (sum(amount) OVER (PARTITION BY account_id ORDER BY happened_at::DATE
                          RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(22, 2) AS week_total,
       rank() OVER (PARTITION BY account_id ORDER BY amount DESC NULLS LAST) AS amount_rank
FROM frame_rows
WHERE account_id IS NOT NULL AND happened_at IS NOT NULL
WINDOW in_time AS (PARTITION BY account_id ORDER BY happened_at, row_id)
