WITH events AS (
    SELECT DISTINCT event_id, device_id, epoch_us(event_ts) AS micros, event_name
    FROM app_log
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND event_name IS NOT NULL
),
neighbours AS (
    SELECT event_name, lead(event_name) OVER in_order AS next_name,
           (micros - lag(micros) OVER in_order) / 1e6 AS pause_before,
           (lead(micros) OVER in_order - micros) / 1e6 AS pause_after
    FROM events
    WINDOW in_order AS (PARTITION BY device_id ORDER BY micros, event_id)
),
moves AS (
    SELECT event_name AS from_event, next_name AS to_event, pause_after AS pause
    FROM neighbours
    WHERE pause_after <= 1800
    UNION ALL
    SELECT '(start)', event_name, NULL FROM neighbours WHERE coalesce(pause_before > 1800, true)
    UNION ALL
    SELECT event_name, '(exit)', NULL FROM neighbours WHERE coalesce(pause_after > 1800, true)
)
SELECT from_event, to_event, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS move_share,
       median(pause) AS median_seconds
FROM moves
GROUP BY from_event, to_event
