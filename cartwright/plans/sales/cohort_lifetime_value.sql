WITH current_orders AS (
    SELECT *, status IN ('paid', 'shipped', 'delivered') AS sold
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
sales AS (
    SELECT user_id, total, ordered_ts,
           date_trunc('month', min(ordered_ts) OVER (PARTITION BY user_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, ordered_ts::DATE) AS age_months
    FROM current_orders
    WHERE sold AND user_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM sales GROUP BY 1
),
grid AS (
    SELECT *, unnest(range(
        date_diff('month', cohort_month, (SELECT max(ordered_ts)::DATE FROM sales)) + 1
    )) AS age_months
    FROM cohorts
),
cells AS (
    SELECT cohort_month, age_months::INTEGER AS age_months, cohort_size,
           count(DISTINCT user_id) AS n_buyers, coalesce(sum(total), 0) AS revenue
    FROM grid
    LEFT JOIN sales USING (cohort_month, age_months)
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY age_months))::DOUBLE / cohort_size
              AS lifetime_value
FROM cells
