WITH taken AS (FROM lineitem WHERE isfinite(l_quantity))
SELECT p_brand, count(*) AS small_lines, count(DISTINCT p_partkey) AS part_count,
       count(*) / sum(count(*)) OVER () AS share
FROM taken line JOIN part ON l_partkey = p_partkey
WHERE p_size <= 25
  AND 5 * l_quantity * (SELECT count(*) FROM taken WHERE l_partkey = line.l_partkey)
      < (SELECT sum(l_quantity) FROM taken WHERE l_partkey = line.l_partkey)
GROUP BY p_brand
