WITH current_orders AS (
    SELECT *, (
        SELECT count(DISTINCT event_id)
        FROM app_log
        WHERE event_name = 'purchase' AND app_log.order_id = order_feed.order_id
    ) AS n_events
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
)
SELECT ordered_ts::DATE AS order_date, count(*) AS n_orders,
       count(*) FILTER (n_events = 0) AS n_untracked,
       count(*) FILTER (n_events > 1) AS n_repeated,
       coalesce(sum(total) FILTER (n_events = 0), 0) AS untracked_value
FROM current_orders
GROUP BY 1
