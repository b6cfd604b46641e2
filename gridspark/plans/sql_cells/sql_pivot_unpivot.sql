WITH totals AS (
    SELECT o_custkey, o_orderstatus AS measure, sum(o_totalprice) AS value
    FROM orders
    WHERE o_orderstatus IN ('F', 'O', 'P') AND NOT isnan(o_totalprice)
    GROUP BY ALL
)
FROM totals
UNION ALL
SELECT o_custkey, 'unfinished', sum(value)
FROM totals
WHERE measure <> 'F'
GROUP BY o_custkey
HAVING count(*) = 2
