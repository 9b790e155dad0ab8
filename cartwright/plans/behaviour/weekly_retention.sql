WITH activity AS (
    SELECT user_id, coalesce(channel, 'unknown') AS channel,
           date_trunc('week', event_ts)::DATE AS active_week,
           min(active_week) OVER (PARTITION BY user_id) AS cohort_week,
           (active_week - cohort_week) // 7 AS age_weeks
    FROM app_log
    LEFT JOIN shoppers USING (user_id)
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
cohorts AS (
    SELECT cohort_week, channel, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(((SELECT max(active_week) FROM activity) - cohort_week) // 7 + 1))
                  AS age_weeks
    FROM cohorts
)
SELECT cohort_week, channel, age_weeks::INTEGER AS age_weeks, cohort_size,
       count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention
FROM grid
LEFT JOIN activity USING (cohort_week, channel, age_weeks)
GROUP BY 1, 2, 3, 4
