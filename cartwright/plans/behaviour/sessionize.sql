WITH events AS (
    SELECT DISTINCT event_id, user_id, event_ts, event_name, product_id
    FROM app_log
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
flagged AS (
    SELECT *, if(event_ts <= lag(event_ts) OVER in_order + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM events
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts, event_id)
),
numbered AS (
    SELECT *, (sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts, event_id))::BIGINT
                  AS session_no
    FROM flagged
)
SELECT user_id, session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS n_events, count(DISTINCT product_id) AS n_products,
       last(event_name ORDER BY event_ts, event_id) AS last_event,
       count(*) FILTER (event_name = 'purchase') > 0 AS purchased
FROM numbered
GROUP BY user_id, session_no
