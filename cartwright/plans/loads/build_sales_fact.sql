WITH current_orders AS (
    SELECT *, status IN ('paid', 'shipped', 'delivered') AS sold
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
changes AS (
    SELECT *
    FROM shopper_feed
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_ts ORDER BY change_id DESC) = 1
)
SELECT l.line_id, l.order_id, o.ordered_ts::DATE AS order_date, o.user_id, l.product_id,
       k.category_name,
       CASE WHEN c.op IS NULL THEN s.tier WHEN c.op <> 'D' THEN c.tier END AS tier,
       (l.quantity * l.unit_price::DECIMAL(28, 2))::DECIMAL(38, 2) AS revenue
FROM current_orders o
ASOF LEFT JOIN changes c ON c.user_id = o.user_id AND c.changed_ts <= o.ordered_ts
LEFT JOIN shoppers s ON s.user_id = o.user_id
JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN categories k ON k.category_id = p.category_id
WHERE o.sold AND l.quantity > 0 AND l.unit_price >= 0
