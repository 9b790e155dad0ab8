WITH subjects AS (
    SELECT experiment, user_id, min(arm) AS arm, min(exposed_ts) AS exposed_ts
    FROM exposures
    WHERE user_id IS NOT NULL
    GROUP BY experiment, user_id
    HAVING count(DISTINCT arm) = 1
),
arms AS (
    SELECT experiment, arm, count(*) AS n_subjects,
           count(*) FILTER (EXISTS (
               SELECT 1
               FROM app_log e
               WHERE e.user_id = subjects.user_id AND event_name = 'purchase'
                 AND event_ts >= exposed_ts AND event_ts < exposed_ts + INTERVAL 14 DAY
           )) AS n_converted
    FROM subjects
    GROUP BY experiment, arm
),
scored AS (
    SELECT a.*, a.n_converted / a.n_subjects AS conversion_rate,
           (a.n_converted + c.n_converted) / (a.n_subjects + c.n_subjects) AS pooled,
           (conversion_rate - c.n_converted / c.n_subjects)
               / nullif(sqrt(pooled * (1 - pooled) * (1 / a.n_subjects + 1 / c.n_subjects)), 0)
               AS z_score
    FROM arms a
    LEFT JOIN arms c ON c.experiment = a.experiment AND c.arm = 'control' AND a.arm <> 'control'
),
tested AS (
    SELECT *, count(*) FILTER (arm <> 'control') OVER (PARTITION BY experiment) AS n_tests,
           -- The two-sided normal probability, from the series of the incomplete gamma function.
           CASE WHEN z_score = 0 THEN 1 WHEN abs(z_score) > 9 THEN 0 ELSE 1 - list_sum([
               exp((k + 0.5) * ln(z_score ** 2 / 2) - z_score ** 2 / 2 - lgamma(k + 1.5))
               FOR k IN range(200)
           ]) END AS tail
    FROM scored
)
SELECT experiment, arm, n_subjects, n_converted, conversion_rate, z_score,
       if(z_score IS NULL, NULL, least(greatest(tail * n_tests, 1e-9), 1)) AS p_value
FROM tested
