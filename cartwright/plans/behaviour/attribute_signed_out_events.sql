WITH sightings AS (
    SELECT device_id, user_id AS likely_user_id, event_ts AS seen_ts
    FROM app_log
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_ts ORDER BY event_id DESC) = 1
),
signed_out AS (
    SELECT DISTINCT event_id, device_id, event_ts FROM app_log WHERE user_id IS NULL
)
SELECT e.*, likely_user_id, seen_ts
FROM signed_out e
ASOF LEFT JOIN sightings s ON s.device_id = e.device_id AND s.seen_ts <= e.event_ts
