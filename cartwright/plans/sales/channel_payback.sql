WITH current_orders AS (
    SELECT *, status IN ('paid', 'shipped', 'delivered') AS sold
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
reports AS (
    SELECT *
    FROM ad_spend
    QUALIFY row_number() OVER (PARTITION BY campaign_id, spend_date ORDER BY reported_ts DESC) = 1
),
spending AS (
    SELECT coalesce(channel, 'unknown') AS channel,
           date_trunc('month', spend_date)::DATE AS month_start, sum(spend) AS spend
    FROM reports
    GROUP BY 1, 2
),
signups AS (
    SELECT coalesce(channel, 'unknown') AS channel,
           date_trunc('month', signed_up_ts)::DATE AS month_start,
           count(DISTINCT s.user_id) AS n_signups, sum(total) AS revenue
    FROM shoppers s
    LEFT JOIN (SELECT * FROM current_orders WHERE sold) o
           ON o.user_id = s.user_id
          AND ordered_ts >= signed_up_ts AND ordered_ts < signed_up_ts + INTERVAL 30 DAY
    GROUP BY 1, 2
),
months AS (
    SELECT channel, month_start, coalesce(spend, 0) AS spend, coalesce(n_signups, 0) AS n_signups,
           coalesce(revenue, 0) AS revenue
    FROM spending
    FULL JOIN signups USING (channel, month_start)
)
SELECT *, spend::DOUBLE / nullif(n_signups, 0) AS cost_per_signup,
       (revenue - spend)::DOUBLE / nullif(spend, 0)::DOUBLE AS roi
FROM months
