WITH contents AS (
    SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL
),
supported AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM contents
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_baskets,
       count(*) / a.support AS confidence_a,
       count(*) / b.support AS confidence_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.support * b.support) AS lift
FROM supported a
JOIN supported b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 3
