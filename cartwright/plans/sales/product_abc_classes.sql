WITH current_orders AS (
    SELECT *, status IN ('paid', 'shipped', 'delivered') AS sold
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
revenues AS (
    SELECT product_id, sum(quantity * unit_price::DECIMAL(28, 2)) AS revenue
    FROM order_lines
    JOIN current_orders USING (order_id)
    WHERE sold AND product_id IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(revenue) OVER best_first AS running, sum(revenue) OVER () AS total
    FROM revenues
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, running::DOUBLE / total::DOUBLE AS running_share,
       CASE WHEN (running - revenue) * 100 < total * 80 THEN 'A'
            WHEN (running - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
