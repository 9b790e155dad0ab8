WITH current_orders AS (
    SELECT *, status IN ('paid', 'shipped', 'delivered') AS sold
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
buyers AS (
    SELECT user_id,
           ((SELECT max(ordered_ts)::DATE FROM current_orders WHERE sold)
               - max(ordered_ts)::DATE)::INTEGER AS recency_days,
           count(*) AS frequency,
           coalesce(sum(total), 0) AS monetary
    FROM current_orders
    WHERE sold AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
