WITH reached AS (
    SELECT status AS milestone, date_trunc('week', min(ordered_ts))::DATE AS order_week,
           (epoch_us(min(updated_ts)) - epoch_us(min(ordered_ts))) / 1e6 / 3600 AS hours
    FROM order_feed
    WHERE status IN ('paid', 'shipped', 'delivered')
    GROUP BY order_id, status
),
timed AS (
    SELECT order_week, milestone, count(*) AS n_orders,
           list(hours ORDER BY hours)[ceil(count(*) / 2)::BIGINT] AS median_hours,
           list(hours ORDER BY hours)[ceil(count(*) * 9 / 10)::BIGINT] AS p90_hours
    FROM reached
    GROUP BY order_week, milestone
),
orders AS (
    FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
pending AS (
    SELECT date_trunc('week', ordered_ts)::DATE AS order_week, milestone, count(*) AS n_pending
    FROM orders
    JOIN (VALUES ('created', 'paid'), ('created', 'shipped'), ('created', 'delivered'),
                 ('paid', 'shipped'), ('paid', 'delivered'), ('shipped', 'delivered')
         ) AS ahead(status, milestone) USING (status)
    GROUP BY ALL
)
SELECT order_week, milestone, coalesce(n_orders, 0) AS n_orders, median_hours, p90_hours,
       coalesce(n_pending, 0) AS n_pending
FROM timed
FULL JOIN pending USING (order_week, milestone)
