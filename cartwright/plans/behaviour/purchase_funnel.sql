WITH viewed AS (
    SELECT user_id, min(event_ts) + INTERVAL 7 DAY AS deadline, min(event_ts) AS reached_ts
    FROM app_log
    WHERE event_name = 'view' AND user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY user_id
),
carted AS (
    SELECT user_id, deadline, min(event_ts) AS reached_ts
    FROM viewed
    JOIN app_log USING (user_id)
    WHERE event_name = 'cart' AND event_ts > reached_ts AND event_ts <= deadline
    GROUP BY ALL
),
checked_out AS (
    SELECT user_id, deadline, min(event_ts) AS reached_ts
    FROM carted
    JOIN app_log USING (user_id)
    WHERE event_name = 'checkout' AND event_ts > reached_ts AND event_ts <= deadline
    GROUP BY ALL
),
purchased AS (
    SELECT user_id, deadline, min(event_ts) AS reached_ts
    FROM checked_out
    JOIN app_log USING (user_id)
    WHERE event_name = 'purchase' AND event_ts > reached_ts AND event_ts <= deadline
    GROUP BY ALL
),
steps AS (
    SELECT 1 AS step_no, 'view' AS step_name, count(*) AS n_users FROM viewed
    UNION ALL SELECT 2, 'cart', count(*) FROM carted
    UNION ALL SELECT 3, 'checkout', count(*) FROM checked_out
    UNION ALL SELECT 4, 'purchase', count(*) FROM purchased
)
SELECT *, n_users / nullif(first(n_users) OVER (ORDER BY step_no), 0) AS share_of_first,
       n_users / nullif(lag(n_users) OVER (ORDER BY step_no), 0) AS share_of_previous
FROM steps
