WITH current_orders AS (
    SELECT *, status IN ('paid', 'shipped', 'delivered') AS sold
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
)
SELECT ordered_ts::DATE AS order_date,
       count(*) AS n_orders,
       count(*) FILTER (sold) AS n_sold,
       count(*) FILTER (status = 'cancelled') AS n_cancelled,
       count(*) FILTER (status = 'returned') AS n_returned,
       coalesce(sum(total) FILTER (sold), 0) AS revenue,
       count(DISTINCT user_id) FILTER (sold) AS n_buyers
FROM current_orders
GROUP BY 1
