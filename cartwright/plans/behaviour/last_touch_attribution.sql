WITH parameters AS (
    SELECT event_id, user_id, event_ts,
           [parameter
            FOR parameter IN split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '&')
            IF split_part(parameter, '=', 1) = 'utm_source'][1] AS first_match
    FROM app_log
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
touches AS (
    SELECT user_id, event_id AS touch_event_id, event_ts AS touch_ts,
           lower(substr(first_match, length('utm_source=') + 1)) AS touch_source
    FROM parameters
    WHERE touch_source <> ''
    QUALIFY row_number() OVER (PARTITION BY user_id, event_ts ORDER BY event_id DESC) = 1
),
purchases AS (
    SELECT DISTINCT event_id, user_id, event_ts FROM app_log WHERE event_name = 'purchase'
)
SELECT p.*, touch_event_id, touch_ts, touch_source
FROM purchases p
ASOF LEFT JOIN touches t ON t.user_id = p.user_id AND t.touch_ts <= p.event_ts
