SELECT row_id, account_id,
       CASE WHEN row_id IS NULL THEN 'account_only'
            WHEN accounts.account_id IS NULL THEN 'frame_only'
            ELSE 'both' END AS match_side,
       amount, account_name, tier
FROM frame_rows FULL JOIN accounts USING (account_id)
