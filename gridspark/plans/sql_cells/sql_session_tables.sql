WITH latest AS (
    FROM frame_rows
    WHERE entry_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC, row_id DESC) = 1
)
SELECT 'copy' AS origin, channel, count(*) AS row_count, sum(amount) AS total_amount
FROM latest
GROUP BY channel
UNION ALL
SELECT 'view', channel, count(*), sum(if(is_active IS false, -amount, amount))
FROM (FROM latest UNION ALL FROM frame_rows WHERE entry_id IS NULL)
WHERE amount IS NULL OR amount >= 0
GROUP BY channel
