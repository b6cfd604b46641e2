WITH charges AS (
    FROM frame_rows
    WHERE amount > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY account_id, happened_at)
)
SELECT credit.row_id, charge.row_id AS matched_row_id,
       charge.happened_at AS matched_at, charge.amount AS matched_amount
FROM (FROM frame_rows WHERE amount < 0) credit
ASOF LEFT JOIN charges charge
  ON credit.account_id = charge.account_id AND credit.happened_at >= charge.happened_at
