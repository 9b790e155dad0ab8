WITH closes AS (
    SELECT DISTINCT date_trunc('month', received_ts)::DATE AS close_month FROM order_feed
), valued AS (
    SELECT close_month, order_id,
           arg_max(CASE WHEN status IN ('paid', 'shipped', 'delivered')
                        THEN coalesce(total * 100, 0) ELSE 0 END, revision)::HUGEINT AS cents
    FROM closes JOIN order_feed ON received_ts < close_month + INTERVAL 1 MONTH
    GROUP BY ALL
), weighted AS (
    SELECT valued.*, line_id, coalesce(quantity * (unit_price * 100)::HUGEINT, 1) AS weight
    FROM valued LEFT JOIN order_lines l
      ON l.order_id = valued.order_id AND quantity > 0 AND unit_price > 0
), divided AS (
    SELECT *, (cents * weight % whole + whole) % whole AS remainder,
           (cents * weight - remainder) // whole AS floored
    FROM (SELECT *, sum(weight) OVER (PARTITION BY close_month, order_id) AS whole FROM weighted)
), shares AS (
    SELECT close_month, order_id, line_id,
           (floored + (row_number() OVER (of_order ORDER BY remainder DESC, line_id)
                       <= cents - sum(floored) OVER of_order)::INT)::BIGINT AS balance_cents
    FROM divided
    WINDOW of_order AS (PARTITION BY close_month, order_id)
)
SELECT close_month, order_id, line_id,
       balance_cents - lag(balance_cents, 1, 0) OVER (
           PARTITION BY order_id, line_id ORDER BY close_month) AS posted_cents,
       balance_cents
FROM shares
QUALIFY posted_cents != 0
