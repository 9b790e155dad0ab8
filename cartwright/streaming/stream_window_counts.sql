WITH counted AS (
    SELECT DISTINCT *
    FROM app_log
    WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 24 HOUR
)
SELECT date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       coalesce(event_name, 'unknown') AS event_name,
       count(*) AS n_events, count(user_id) AS n_signed_in
FROM counted
GROUP BY 1, 2, 3
