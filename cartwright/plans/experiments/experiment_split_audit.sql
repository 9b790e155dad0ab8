WITH seen AS (
    SELECT DISTINCT experiment, arm, user_id,
           count(DISTINCT arm) OVER (PARTITION BY user_id, experiment) = 1 AS is_subject,
           count(DISTINCT experiment) OVER (PARTITION BY user_id) > 1 AS is_shared
    FROM exposures
    WHERE user_id IS NOT NULL
),
arms AS (
    SELECT experiment, arm,
           count(*) FILTER (is_subject) AS n_subjects,
           count(*) FILTER (NOT is_subject) AS n_mixed,
           count(*) FILTER (is_subject AND is_shared) AS n_shared
    FROM seen
    GROUP BY ALL
),
statistics AS (
    SELECT experiment, (count(*) - 1) / 2 AS shape,
           count(*) * var_pop(n_subjects) / avg(n_subjects) AS chi_square
    FROM arms
    GROUP BY experiment
    HAVING count(*) > 1 AND sum(n_subjects) > 0
),
tests AS (
    SELECT experiment, chi_square,
           -- The upper tail, from the series of the incomplete gamma function.
           greatest(1e-9, CASE WHEN chi_square = 0 THEN 1 WHEN chi_square > 1000 THEN 0
               ELSE 1 - list_sum([
                   exp((shape + k) * ln(chi_square / 2) - chi_square / 2 - lgamma(shape + k + 1))
                   FOR k IN range(1000)
               ]) END) AS p_value
    FROM statistics
)
SELECT * FROM arms LEFT JOIN tests USING (experiment)
