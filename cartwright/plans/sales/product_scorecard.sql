WITH current_orders AS (
    SELECT *
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
ratings AS (
    SELECT product_id, count(*) AS n_ratings, sum(stars) AS stars
    FROM reviews
    WHERE stars BETWEEN 1 AND 5
    GROUP BY product_id
),
cards AS (
    SELECT product_id, coalesce(n_ratings, 0) AS n_ratings, coalesce(stars, 0) AS stars,
           count(DISTINCT order_id) FILTER (status IN ('delivered', 'returned')) AS n_arrived,
           count(DISTINCT order_id) FILTER (status = 'returned') AS n_returned
    FROM products
    LEFT JOIN ratings USING (product_id)
    LEFT JOIN order_lines USING (product_id)
    LEFT JOIN current_orders USING (order_id)
    GROUP BY 1, 2, 3
)
SELECT product_id, n_ratings,
       (stars + 10 * (sum(stars) OVER () / nullif(sum(n_ratings) OVER (), 0))) / (n_ratings + 10)
           AS rating,
       n_arrived, n_returned,
       (n_returned + 10 * (sum(n_returned) OVER () / nullif(sum(n_arrived) OVER (), 0)))
           / (n_arrived + 10) AS return_rate
FROM cards
