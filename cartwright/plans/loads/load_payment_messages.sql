WITH objects AS (
    SELECT message_id, order_id,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
           END AS body
    FROM payment_inbox
),
fields AS (
    SELECT *,
           if(json_type(body, '$.payment_id') = 'VARCHAR', body ->> '$.payment_id', NULL)
               AS payment_id,
           body ->> '$.kind' AS kind,
           body ->> '$.paid_at' AS paid_at,
           try_strptime(body ->> '$.paid_at', '%Y-%m-%dT%H:%M:%SZ') AS paid_ts,
           if(json_type(body, '$.method.type') = 'VARCHAR', body ->> '$.method.type', NULL)
               AS pay_method,
           if(json_type(body, '$.amount_cents') IN ('BIGINT', 'UBIGINT'),
              try_cast(body ->> '$.amount_cents' AS BIGINT), NULL) AS amount_cents
    FROM objects
),
valid AS (
    SELECT message_id, payment_id, kind, amount_cents, paid_ts, pay_method,
           message_id > min(message_id) OVER (PARTITION BY payment_id) AS is_repeat
    FROM fields
    WHERE order_id IS NOT NULL AND payment_id <> '' AND kind IN ('charge', 'refund')
      AND amount_cents > 0 AND strftime(paid_ts, '%Y-%m-%dT%H:%M:%SZ') = paid_at
)
SELECT message_id,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN is_repeat IS NULL THEN 'invalid'
            WHEN is_repeat THEN 'repeat'
            ELSE 'loaded' END AS outcome,
       order_id, payment_id, kind, amount_cents, paid_ts, pay_method
FROM objects
LEFT JOIN valid USING (message_id)
