WITH counted AS (
    SELECT DISTINCT *
    FROM app_log
    WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 24 HOUR
),
sequenced AS (
    SELECT *, event_ts + INTERVAL 24 HOUR AS due_ts,
           event_name = 'cart' AND coalesce(lead(event_ts) OVER in_order > due_ts, true)
               AS is_abandoned,
           row_number() OVER in_order AS event_no
    FROM counted
    WHERE user_id IS NOT NULL AND event_name IN ('cart', 'purchase')
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts, event_id)
)
SELECT event_id, user_id, product_id, due_ts,
       event_no - lag(event_no, 1, 0) OVER (PARTITION BY user_id ORDER BY event_no) AS n_carts
FROM sequenced
WHERE is_abandoned OR event_name = 'purchase'
QUALIFY is_abandoned AND due_ts < (SELECT max(received_ts) FROM app_log)
