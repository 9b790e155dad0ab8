WITH deleted AS (
    SELECT user_id, true AS is_deleted
    FROM shopper_feed
    GROUP BY user_id
    HAVING arg_max(op, change_id) = 'D'
),
mentions AS (
    SELECT 'shoppers' AS source, user_id FROM shoppers
    UNION ALL SELECT 'app_log', user_id FROM app_log
    UNION ALL SELECT 'reviews', user_id FROM reviews
    UNION ALL SELECT 'order_feed', user_id FROM order_feed
)
SELECT table_name,
       count(source) AS rows_before,
       count(is_deleted) AS rows_erased,
       rows_before - if(table_name = 'order_feed', 0, rows_erased) AS rows_after,
       count(DISTINCT user_id) FILTER (is_deleted IS NULL) AS users_after
FROM (VALUES ('shoppers'), ('app_log'), ('reviews'), ('order_feed')) AS names (table_name)
LEFT JOIN mentions ON source = table_name
LEFT JOIN deleted USING (user_id)
GROUP BY table_name
