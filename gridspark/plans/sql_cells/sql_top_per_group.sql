SELECT o_custkey,
       (rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey))::INT AS place,
       o_orderkey, o_totalprice
FROM orders
WHERE o_custkey IS NOT NULL AND NOT isnan(o_totalprice)
QUALIFY place <= 3
