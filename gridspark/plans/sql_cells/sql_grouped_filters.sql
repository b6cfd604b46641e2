SELECT o_custkey,
       count(*) AS order_count,
       count(CASE WHEN o_orderpriority = '1-URGENT' THEN 1 END) AS urgent_count,
       count(DISTINCT o_orderpriority) AS priority_count,
       count(DISTINCT date_trunc('day', o_orderdate)) AS day_count,
       sum(CASE WHEN o_orderstatus = 'O' THEN o_totalprice END) AS open_total
FROM orders
WHERE year(o_orderdate) >= 1997
GROUP BY o_custkey
HAVING order_count >= 5
