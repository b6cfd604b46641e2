WITH kept AS (
    SELECT coalesce(tier, 'unknown') AS tier, date_trunc('month', happened_at)::DATE AS month,
           count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
    FROM frame_rows LEFT JOIN accounts USING (account_id)
    WHERE year(happened_at) = 2024
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT this.*,
       ['down', 'none', 'up'][sign(this.total_amount - earlier.total_amount) + 2] AS direction,
       this.tier || ': ' || if(this.total_amount < 0, '-', '')
           || format('{:,}', trunc(abs(this.total_amount))::BIGINT)
           || right(this.total_amount::VARCHAR, 3) AS headline
FROM kept this
LEFT JOIN kept earlier ON earlier.tier = this.tier AND earlier.month = this.month - INTERVAL 1 MONTH
