WITH events AS (
    SELECT DISTINCT event_id, device_id, event_ts
    FROM app_log
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
),
bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY device_id ORDER BY epoch_us(event_ts)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS burst
    FROM events
)
SELECT device_id, max(burst) AS peak_events,
       first(event_ts ORDER BY burst DESC, event_ts) AS peak_ts, count(*) AS n_events
FROM bursts
GROUP BY device_id
HAVING max(burst) >= 30
