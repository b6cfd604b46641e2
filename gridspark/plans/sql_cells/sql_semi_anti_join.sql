SELECT c_custkey, c_name, c_mktsegment
FROM customer
WHERE EXISTS (FROM orders WHERE o_custkey = c_custkey AND o_orderpriority = '1-URGENT'
                            AND year(o_orderdate) = 2000)
  AND NOT EXISTS (FROM orders WHERE o_custkey = c_custkey AND year(o_orderdate) > 2000)
