WITH current_orders AS (
    SELECT *
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
summed AS (
    SELECT order_id, coalesce(sum(quantity * unit_price::DECIMAL(28, 2)), 0) AS lines_total,
           bool_or(quantity IS NULL OR unit_price IS NULL) AS has_unpriced
    FROM order_lines
    GROUP BY order_id
)
SELECT order_id, total, lines_total, total - lines_total AS difference,
       CASE WHEN total IS NULL THEN 'no_total'
            WHEN lines_total IS NULL THEN 'no_lines'
            WHEN has_unpriced THEN 'unpriced_lines'
            WHEN difference > 0 THEN 'total_higher'
            WHEN difference < 0 THEN 'total_lower' END AS finding
FROM current_orders
LEFT JOIN summed USING (order_id)
WHERE finding IS NOT NULL
