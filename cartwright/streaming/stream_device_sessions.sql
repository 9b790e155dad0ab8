WITH counted AS (
    SELECT DISTINCT *
    FROM app_log
    WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 24 HOUR
),
flagged AS (
    SELECT *, if(event_ts <= lag(event_ts) OVER in_order + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM counted
    WHERE device_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_ts, event_id)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY event_ts, event_id) AS session_no
    FROM flagged
)
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_events,
       count(*) FILTER (event_name = 'purchase') AS n_purchases, count(user_id) > 0 AS signed_in
FROM numbered
GROUP BY device_id, session_no
