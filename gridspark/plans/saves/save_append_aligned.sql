SELECT row_id,
       CASE WHEN status_text IN ('draft', 'open', 'paid', 'void') THEN status_text END AS status,
       CASE WHEN regexp_full_match(
                stamp_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
            THEN try_cast(stamp_text AS TIMESTAMP)
            WHEN regexp_full_match(
                stamp_text,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)')
            THEN make_timestamp(epoch_us(try_cast(stamp_text AS TIMESTAMPTZ))) END AS stamp,
       CASE WHEN regexp_full_match(qty_text, ' *[+-]?\d+ *')
            THEN try_cast(qty_text AS BIGINT) END AS qty,
       CASE WHEN regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN amount_text::DOUBLE END AS amount,
       NULL::VARCHAR AS reviewer
FROM sheet_rows
