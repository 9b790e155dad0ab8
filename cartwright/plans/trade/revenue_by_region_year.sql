SELECT r_name AS region,
       year(o_orderdate)::INTEGER AS order_year,
       count(*) AS n_orders,
       count(DISTINCT o_custkey) AS n_customers,
       sum(if(isfinite(o_totalprice), round(o_totalprice * 100), NULL)::BIGINT)::BIGINT
           AS revenue_cents
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
