WITH months AS (
    SELECT DISTINCT date_trunc('month', received_ts)::DATE AS snapshot_month,
           date_trunc('month', received_ts) + INTERVAL 1 MONTH AS month_end
    FROM (SELECT received_ts FROM order_feed UNION ALL SELECT received_ts FROM app_log)
),
orders AS (
    FROM order_feed JOIN months ON received_ts < month_end
    QUALIFY row_number() OVER (PARTITION BY snapshot_month, order_id ORDER BY revision DESC) = 1
),
sales AS (
    SELECT snapshot_month, user_id, count(*) AS n_sold, sum(total) AS revenue,
           max(ordered_ts) AS last_order_ts
    FROM orders
    WHERE status IN ('paid', 'shipped', 'delivered')
    GROUP BY ALL
),
platforms AS (
    SELECT snapshot_month, user_id, context.platform AS platform, count(DISTINCT event_id) AS n
    FROM app_log
    JOIN months ON date_trunc('month', event_ts) = snapshot_month AND received_ts < month_end
    GROUP BY ALL
),
activity AS (
    SELECT snapshot_month, user_id, sum(n)::BIGINT AS n_events,
           first(platform ORDER BY platform IS NULL, n DESC, platform) AS main_platform
    FROM platforms
    GROUP BY ALL
),
ratings AS (
    SELECT snapshot_month, user_id, count(*) AS n_reviews,
           avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
    FROM reviews JOIN months ON written_ts < month_end
    GROUP BY ALL
)
SELECT snapshot_month, user_id, coalesce(n_sold, 0) AS n_sold,
       coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue, last_order_ts,
       coalesce(n_events, 0) AS n_events, main_platform, coalesce(n_reviews, 0) AS n_reviews,
       mean_stars
FROM shoppers
JOIN months ON signed_up_ts < month_end
LEFT JOIN sales USING (snapshot_month, user_id)
LEFT JOIN activity USING (snapshot_month, user_id)
LEFT JOIN ratings USING (snapshot_month, user_id)
