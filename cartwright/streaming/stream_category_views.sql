WITH counted AS (
    SELECT DISTINCT *
    FROM app_log
    WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 24 HOUR
),
placed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           category_id, event_name
    FROM counted
    LEFT JOIN products USING (product_id)
    WHERE event_name IN ('view', 'cart')
)
SELECT window_start, category_id,
       count(*) FILTER (event_name = 'view') AS n_views,
       count(*) FILTER (event_name = 'cart') AS n_carts
FROM placed
GROUP BY window_start, category_id
