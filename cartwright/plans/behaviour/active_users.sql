WITH user_days AS (
    SELECT DISTINCT user_id, event_ts::DATE AS active_on,
           (min(event_ts) OVER (PARTITION BY user_id))::DATE AS first_on
    FROM app_log
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(active_on)::DATE, max(active_on)::DATE, INTERVAL 1 DAY))::DATE
               AS activity_date
    FROM user_days
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (active_on = activity_date) AS dau,
       count(DISTINCT user_id) FILTER (active_on >= activity_date - 6) AS wau,
       count(DISTINCT user_id) AS mau,
       count(DISTINCT user_id) FILTER (first_on = activity_date) AS new_users,
       dau / nullif(mau, 0) AS stickiness
FROM calendar
LEFT JOIN user_days ON active_on BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
