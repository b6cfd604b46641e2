WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT account_id, category, label, amount, if(ratio = 0, 0, ratio) AS ratio,
                 is_active, due_date, note
          FROM frame_rows)
)
SELECT column_name,
       count(*) AS count_all,
       count(value) AS count_values,
       count(DISTINCT [value]) AS count_unique,
       count_all - count_values AS count_empty,
       printf('%.2f%%', count_empty / count_all * 100) AS percent_empty,
       printf('%.2f%%', count_values / count_all * 100) AS percent_not_empty
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
