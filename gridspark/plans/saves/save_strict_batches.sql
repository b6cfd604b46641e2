WITH checked AS (
    SELECT batch_id,
           CASE WHEN regexp_full_match(qty_text, ' *[+-]?\d+ *')
                THEN try_cast(qty_text AS BIGINT) END AS qty,
           (qty_text IS NOT NULL AND qty IS NULL)
               OR NOT regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AS is_bad
    FROM sheet_rows
)
SELECT batch_id, count(*) AS source_rows, count(*) FILTER (is_bad) AS bad_rows,
       if(bad_rows = 0, 'written', 'failed') AS status,
       if(bad_rows = 0, source_rows, 0) AS rows_written,
       if(bad_rows = 0, max(qty), NULL) AS max_qty
FROM checked
GROUP BY batch_id
