SELECT l_orderkey, l_partkey, l_linenumber, l_quantity, l_extendedprice, l_returnflag, l_shipdate,
       l_extendedprice * (1 - ifnull(l_discount, 0)) * (1 + ifnull(l_tax, 0)) AS net_price,
       CASE WHEN l_quantity >= 30 THEN 'large'
            WHEN l_quantity >= 10 THEN 'medium'
            WHEN l_quantity < 10 THEN 'small'
            ELSE 'unknown' END AS size_band
FROM lineitem
