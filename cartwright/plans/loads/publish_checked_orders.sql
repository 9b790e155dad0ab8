WITH orders AS (
    FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
checked AS (
    SELECT ordered_ts::DATE AS order_date,
           coalesce(total < 0, true) AS bad_total,
           user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shoppers) AS unknown_user,
           order_id NOT IN (SELECT order_id FROM order_lines) AS no_lines,
           order_id IN (SELECT order_id FROM order_lines ANTI JOIN products USING (product_id))
               AS unknown_product,
           revision > (SELECT count(DISTINCT revision) FROM order_feed
                       WHERE order_id = orders.order_id AND revision >= 1) AS lost_revision
    FROM orders
),
rules AS (
    SELECT order_date, rule_name, count(*) AS n_orders, count(*) FILTER (is_broken) AS n_failed,
           n_failed * 20 <= n_orders AS passed, count(*) FILTER (is_faultless) AS n_faultless
    FROM (
        UNPIVOT (
            SELECT *, NOT (bad_total OR unknown_user OR no_lines OR unknown_product OR lost_revision)
                      AS is_faultless
            FROM checked
        )
        ON bad_total, unknown_user, no_lines, unknown_product, lost_revision
        INTO NAME rule_name VALUE is_broken
    )
    GROUP BY order_date, rule_name
)
SELECT * EXCLUDE n_faultless, bool_and(passed) OVER (PARTITION BY order_date) AS published,
       if(published, n_faultless, 0) AS n_published
FROM rules
