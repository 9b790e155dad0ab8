WITH bad_hours AS (
    SELECT coalesce(context.platform, 'unknown') AS platform, date_trunc('hour', event_ts) AS hour,
           count(DISTINCT event_id) AS n_events,
           count(DISTINCT event_id) FILTER (event_name = 'error') AS n_errors
    FROM app_log
    WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 24 HOUR
    GROUP BY 1, 2
    HAVING n_errors >= 2 AND n_errors * 10 >= n_events
),
runs AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY platform ORDER BY hour)) AS run
    FROM bad_hours
)
SELECT platform, min(hour) AS start_ts, max(hour) + INTERVAL 1 HOUR AS end_ts,
       sum(runs.n_events)::BIGINT AS n_events, sum(runs.n_errors)::BIGINT AS n_errors,
       max(runs.n_errors / runs.n_events) AS peak_rate
FROM runs
GROUP BY platform, run
