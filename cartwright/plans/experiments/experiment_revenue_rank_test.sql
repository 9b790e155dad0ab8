WITH subjects AS (
    SELECT experiment, user_id, min(arm) AS arm, min(exposed_ts) AS exposed_ts
    FROM exposures
    WHERE user_id IS NOT NULL
    GROUP BY experiment, user_id
    HAVING count(DISTINCT arm) = 1
),
current_orders AS (
    SELECT *, status IN ('paid', 'shipped', 'delivered') AS sold
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
revenues AS (
    SELECT experiment, arm, s.user_id, coalesce(sum(total) FILTER (sold), 0) AS revenue
    FROM subjects s
    LEFT JOIN current_orders o
           ON o.user_id = s.user_id
          AND ordered_ts >= exposed_ts AND ordered_ts < exposed_ts + INTERVAL 14 DAY
    GROUP BY ALL
),
ranked AS (
    SELECT experiment, tested.arm, revenues.arm = 'control' AS is_control,
           count(*) OVER (PARTITION BY experiment, tested.arm, revenue) AS n_tied,
           rank() OVER (PARTITION BY experiment, tested.arm ORDER BY revenue) + (n_tied - 1) / 2
               AS midrank
    FROM (SELECT DISTINCT experiment, arm FROM subjects WHERE arm <> 'control') AS tested
    JOIN revenues USING (experiment)
    WHERE revenues.arm IN ('control', tested.arm)
),
arms AS (
    SELECT experiment, arm,
           count(*) FILTER (NOT is_control) AS n_subjects,
           count(*) FILTER (is_control) AS n_control,
           sum(midrank) FILTER (NOT is_control) - n_subjects * (n_subjects + 1) / 2 AS u_statistic,
           (u_statistic - n_subjects * n_control / 2)
               / nullif(sqrt(n_subjects * n_control / count(*) * var_samp(midrank)), 0) AS z_score
    FROM ranked
    GROUP BY experiment, arm
    HAVING n_control > 0
),
tested AS (
    SELECT *,
           -- The two-sided normal probability, from the series of the incomplete gamma function.
           CASE WHEN z_score = 0 THEN 1 WHEN abs(z_score) > 9 THEN 0 ELSE 1 - list_sum([
               exp((k + 0.5) * ln(z_score ** 2 / 2) - z_score ** 2 / 2 - lgamma(k + 1.5))
               FOR k IN range(200)
           ]) END AS tail
    FROM arms
)
SELECT * EXCLUDE (tail), if(z_score IS NULL, NULL, greatest(tail, 1e-9)) AS p_value FROM tested
