WITH calendar AS (
    SELECT unnest(generate_series(min(updated_ts)::DATE, max(updated_ts), INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM order_feed
),
states AS (
    SELECT backlog_date, status, total, ordered_ts
    FROM calendar
    JOIN order_feed ON updated_ts::DATE <= backlog_date
    QUALIFY row_number() OVER (PARTITION BY backlog_date, order_id ORDER BY revision DESC) = 1
)
SELECT backlog_date, status, count(*) AS n_orders, coalesce(sum(total), 0) AS open_value,
       (backlog_date - min(ordered_ts)::DATE)::INTEGER AS oldest_days
FROM states
WHERE status IN ('created', 'paid', 'shipped')
GROUP BY backlog_date, status
