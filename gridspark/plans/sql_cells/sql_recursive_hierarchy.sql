WITH RECURSIVE rooted AS (
    SELECT account_id, [account_id] AS lineage
    FROM accounts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT child.account_id, list_append(lineage, child.account_id)
    FROM rooted JOIN accounts child ON child.parent_id = rooted.account_id
),
subtrees AS (
    SELECT ancestor AS account_id, count(DISTINCT account_id) AS subtree_accounts,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS subtree_amount
    FROM (SELECT account_id, unnest(lineage) AS ancestor FROM rooted)
    LEFT JOIN frame_rows USING (account_id)
    GROUP BY ancestor
)
SELECT account_id, lineage[1] AS root_id, (len(lineage) - 1)::INT AS depth,
       subtree_accounts, subtree_amount
FROM accounts LEFT JOIN rooted USING (account_id) LEFT JOIN subtrees USING (account_id)
