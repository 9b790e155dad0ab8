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
           if(json_type(body, '$.amount_cents') IN ('BIGINT', 'UBIGINT'),
              try_cast(body ->> '$.amount_cents' AS BIGINT), NULL) AS amount_cents
    FROM objects
),
payments AS (
    SELECT *
    FROM fields
    WHERE order_id IS NOT NULL AND payment_id <> '' AND kind IN ('charge', 'refund')
      AND amount_cents > 0
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY message_id) = 1
),
current_orders AS (
    SELECT *, status IN ('paid', 'shipped', 'delivered') AS sold
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
balances AS (
    SELECT order_id, sold,
           CASE WHEN sold THEN (total * 100)::BIGINT WHEN NOT sold THEN 0 END AS due_cents,
           coalesce(sum(if(kind = 'charge', amount_cents, -amount_cents)), 0)::BIGINT AS net_cents,
           count(payment_id) AS n_payments
    FROM current_orders
    FULL JOIN payments USING (order_id)
    GROUP BY ALL
)
SELECT order_id, due_cents, net_cents, n_payments,
       CASE WHEN sold IS NULL THEN 'no_order'
            WHEN due_cents IS NULL THEN 'no_total'
            WHEN net_cents = due_cents THEN 'settled'
            WHEN n_payments = 0 THEN 'unpaid'
            WHEN net_cents < due_cents THEN 'underpaid'
            ELSE 'overpaid' END AS verdict
FROM balances
