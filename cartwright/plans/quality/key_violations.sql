SELECT 'repeated_key' AS violation, l_orderkey AS order_key, l_linenumber AS line_number,
       count(*) AS n_rows
FROM lineitem
GROUP BY l_orderkey, l_linenumber
HAVING count(*) > 1
UNION ALL
SELECT 'no_order', l_orderkey, NULL, count(*)
FROM lineitem
WHERE l_orderkey NOT IN (SELECT o_orderkey FROM orders)
GROUP BY l_orderkey
UNION ALL
SELECT 'no_lines', o_orderkey, NULL, 0
FROM orders
WHERE o_orderkey NOT IN (SELECT l_orderkey FROM lineitem)
