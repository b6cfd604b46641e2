SELECT r_name, n_name, year(o_orderdate)::INT AS order_year,
       count(*) AS line_count, count(DISTINCT c_custkey) AS customer_count,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
