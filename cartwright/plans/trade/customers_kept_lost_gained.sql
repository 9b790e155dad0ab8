WITH active AS (
    SELECT DISTINCT o_custkey, year(o_orderdate)::INTEGER AS order_year, true AS is_active
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
year_before AS (
    SELECT o_custkey, order_year + 1 AS order_year, true AS was_active FROM active
)
SELECT order_year, o_custkey,
       CASE WHEN is_active AND was_active THEN 'kept' WHEN is_active THEN 'gained' ELSE 'lost' END
           AS movement
FROM active
FULL JOIN year_before USING (o_custkey, order_year)
WHERE order_year > (SELECT min(order_year) FROM active)
  AND order_year <= (SELECT max(order_year) FROM active)
