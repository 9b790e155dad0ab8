WITH new_orders AS (
    SELECT DISTINCT order_id, ordered_ts
    FROM order_feed
    WHERE revision = 1 AND received_ts BETWEEN ordered_ts AND ordered_ts + INTERVAL 24 HOUR
)
SELECT o.order_id, m.message_id, o.ordered_ts,
       (epoch_us(m.received_ts) - epoch_us(o.ordered_ts)) / 1e6 AS wait_seconds
FROM new_orders o
LEFT JOIN payment_inbox m
       ON m.order_id = o.order_id
      AND m.received_ts BETWEEN o.ordered_ts AND o.ordered_ts + INTERVAL 1 HOUR
