WITH current_orders AS (
    SELECT *
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
)
SELECT date_trunc('week', ordered_ts)::DATE AS order_week, status, count(*) AS n_orders,
       coalesce(sum(total), 0) AS order_value
FROM current_orders
GROUP BY 1, 2
