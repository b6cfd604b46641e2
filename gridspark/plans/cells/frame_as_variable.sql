WITH months AS (
    SELECT account_id, date_trunc('month', happened_at)::DATE AS month,
           count(*) AS entries, sum(amount)::VARCHAR AS total
    FROM frame_rows
    WHERE account_id IS NOT NULL AND happened_at IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, count(*)::INT AS month_count,
       to_json(list({'month': month, 'rows': entries, 'total': total} ORDER BY month))::VARCHAR
           AS frame_json
FROM months
GROUP BY ALL
