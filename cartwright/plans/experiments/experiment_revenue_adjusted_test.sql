WITH subjects AS (
    SELECT experiment, user_id, min(arm) AS arm, min(exposed_ts) AS exposed_ts
    FROM exposures
    WHERE user_id IS NOT NULL
    GROUP BY experiment, user_id
    HAVING count(DISTINCT arm) = 1
),
sales AS (
    SELECT *
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
        AND status IN ('paid', 'shipped', 'delivered')
),
revenues AS (
    SELECT experiment, arm,
           coalesce(sum(total) FILTER (ordered_ts >= exposed_ts
               AND ordered_ts < exposed_ts + INTERVAL 14 DAY), 0)::DOUBLE AS revenue,
           coalesce(sum(total) FILTER (ordered_ts < exposed_ts
               AND ordered_ts >= exposed_ts - INTERVAL 56 DAY), 0)::DOUBLE AS earlier
    FROM subjects
    LEFT JOIN sales USING (user_id)
    GROUP BY experiment, arm, user_id
),
centred AS (
    SELECT *, earlier - avg(earlier) OVER (PARTITION BY experiment, arm) AS excess
    FROM revenues
    QUALIFY count(*) OVER (PARTITION BY experiment, arm) > 1
),
adjusted AS (
    SELECT *, revenue - earlier
                  * coalesce(sum(excess * revenue) OVER whole
                      / nullif(sum(excess * excess) OVER whole, 0), 0) AS outcome
    FROM centred
    WINDOW whole AS (PARTITION BY experiment)
),
arms AS (
    SELECT experiment, arm, avg(outcome) AS mean, var_samp(outcome) / count(*) AS variance,
           var_samp(revenue) / count(*) AS raw_variance
    FROM adjusted
    GROUP BY experiment, arm
),
scored AS (
    SELECT a.experiment, a.arm, a.mean - c.mean AS adjusted_gain,
           sqrt(a.variance + c.variance) AS standard_error,
           1 - (a.variance + c.variance) / nullif(a.raw_variance + c.raw_variance, 0)
               AS variance_reduction,
           adjusted_gain / nullif(standard_error, 0) AS z_score
    FROM arms a
    JOIN arms c ON c.experiment = a.experiment AND c.arm = 'control' AND a.arm <> 'control'
)
SELECT *,
       -- The two-sided normal probability, from the series of the incomplete gamma function.
       CASE WHEN z_score = 0 THEN 1 WHEN abs(z_score) > 9 THEN 1e-9
            WHEN z_score IS NOT NULL THEN greatest(1e-9, 1 - list_sum([
                exp((k + 0.5) * ln(z_score ** 2 / 2) - z_score ** 2 / 2 - lgamma(k + 1.5))
                FOR k IN range(200)
            ])) END AS p_value
FROM scored
