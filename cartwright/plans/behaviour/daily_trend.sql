WITH purchases AS (
    SELECT DISTINCT event_id, event_ts::DATE AS event_date,
           if(json_valid(props), props, NULL) AS fields
    FROM app_log
    WHERE event_name = 'purchase' AND event_ts IS NOT NULL
),
days AS (
    SELECT event_date, count(*) AS n_purchases,
           coalesce(sum(try_cast(fields ->> '$.value_cents' AS BIGINT))
               FILTER (json_type(fields, '$.value_cents') IN ('BIGINT', 'UBIGINT')), 0)::BIGINT
               AS value_cents
    FROM purchases
    GROUP BY event_date
)
SELECT *, (sum(value_cents) OVER (ORDER BY event_date))::BIGINT AS running_cents,
       (sum(value_cents) OVER (ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING))::BIGINT
           AS trailing_cents
FROM days
