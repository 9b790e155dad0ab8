WITH counts AS (
    SELECT event_name, event_ts::DATE AS event_date, count(DISTINCT event_id) AS n_events
    FROM app_log
    WHERE event_name IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
               AS event_date
    FROM counts
),
days AS (
    SELECT event_name, event_date, coalesce(n_events, 0) AS n_events
    FROM (SELECT *, unnest((SELECT list(DISTINCT event_name) FROM counts)) AS event_name
          FROM calendar)
    LEFT JOIN counts USING (event_name, event_date)
)
SELECT *, avg(n_events) OVER before AS baseline_mean,
       stddev_samp(n_events) OVER before AS baseline_sd,
       (n_events - baseline_mean) / nullif(baseline_sd, 0) AS z_score,
       abs(n_events - baseline_mean) > 3 * baseline_sd AS is_anomaly
FROM days
WINDOW before AS (
    PARTITION BY event_name ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER before = 28
