WITH calendar AS (
    SELECT range::DATE AS day, category
    FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY),
         (SELECT DISTINCT category FROM frame_rows WHERE category IS NOT NULL)
)
SELECT day, calendar.category, isodow(day)::INT AS iso_weekday, week(day)::INT AS iso_week,
       last_day(day) AS month_end, count(row_id) AS row_count,
       avg(due_date - day) AS mean_days_to_due
FROM calendar
LEFT JOIN frame_rows ON frame_rows.category = calendar.category AND happened_at::DATE = day
GROUP BY ALL
