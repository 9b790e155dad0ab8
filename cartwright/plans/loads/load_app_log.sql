WITH events AS (
    SELECT event_id, user_id, device_id, event_name, event_ts, received_ts, count(*) AS n_rows
    FROM app_log
    GROUP BY ALL
)
SELECT received_ts::DATE AS received_date,
       CASE WHEN event_ts IS NULL THEN 'no_time'
            WHEN event_name IS NULL OR event_name NOT IN (
                'open', 'search', 'view', 'cart', 'checkout', 'purchase', 'error'
            ) THEN 'bad_name'
            WHEN user_id IS NULL AND device_id IS NULL THEN 'no_actor'
            WHEN event_ts > received_ts THEN 'from_future'
            ELSE 'loaded' END AS outcome,
       count(*) AS n_events,
       sum(n_rows - 1)::BIGINT AS n_copies,
       count(*) FILTER (event_ts::DATE < received_ts::DATE) AS n_late
FROM events
GROUP BY 1, 2
