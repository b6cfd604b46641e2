WITH dated AS (
    SELECT *, DATE '2000-01-03' + 14 * floor((happened_at::DATE - DATE '2000-01-03') / 14)::INT
                  AS first_day
    FROM frame_rows
)
SELECT row_id,
       date_diff('day', happened_at::DATE, due_date) AS days_to_due,
       CASE WHEN quantity = 0 THEN amount::DOUBLE * 'inf'::DOUBLE
            ELSE amount::DOUBLE / quantity END AS unit_price,
       first_day::TIMESTAMP AS fortnight,
       date_diff('millisecond', DATE '1970-01-01', first_day) AS fortnight_ms,
       strftime(happened_at, '%Y-%W') AS week_label,
       len(tags) AS tag_count,
       list_filter(tags, lambda tag, place: place IN (2, 3)) AS middle_tags,
       try(props -> 'seats')::VARCHAR AS seats_json,
       regexp_replace(label, '.{0,5}$', '', 's') AS label_stem,
       regexp_full_match(label, '[a-z]+ [a-z]+ [A-Z]-[0-9]+') AS is_coded
FROM dated
