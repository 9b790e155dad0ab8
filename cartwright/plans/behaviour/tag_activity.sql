WITH product_tags AS (
    SELECT DISTINCT product_id, trim(lower(unnest(tags)), ' ') AS tag FROM products
),
events AS (
    SELECT DISTINCT event_id, product_id, event_name, coalesce(context.platform, '') AS platform
    FROM app_log
)
SELECT tag, count(DISTINCT product_id) AS n_products,
       count(*) FILTER (event_name = 'view' AND platform = 'android') AS views_android,
       count(*) FILTER (event_name = 'view' AND platform = 'ios') AS views_ios,
       count(*) FILTER (event_name = 'view' AND platform = 'web') AS views_web,
       count(*) FILTER (event_name = 'view' AND platform NOT IN ('android', 'ios', 'web'))
           AS views_other,
       count(*) FILTER (event_name = 'cart') AS n_carts,
       n_carts / nullif(count(*) FILTER (event_name = 'view'), 0) AS cart_rate
FROM product_tags
LEFT JOIN events USING (product_id)
WHERE tag <> ''
GROUP BY tag
