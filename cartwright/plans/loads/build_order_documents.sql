WITH histories AS (
    SELECT order_id, list(struct_pack(revision, status, updated_ts) ORDER BY revision) AS history
    FROM (SELECT DISTINCT * FROM order_feed)
    GROUP BY order_id
), contents AS (
    SELECT order_id,
           list(struct_pack(line_id, product_id, quantity, unit_price, title, tags)
                ORDER BY line_id) AS lines
    FROM (SELECT * FROM order_lines LEFT JOIN products USING (product_id))
    GROUP BY order_id
), mail AS (
    SELECT order_id,
           list(struct_pack(message_id, received_ts, payload) ORDER BY message_id) AS messages
    FROM payment_inbox
    GROUP BY order_id
)
SELECT order_id, user_id, status, total, ordered_ts,
       coalesce(lines, []) AS lines, history, coalesce(messages, []) AS messages
FROM (SELECT DISTINCT ON (order_id) * FROM order_feed ORDER BY order_id, revision DESC)
JOIN histories USING (order_id)
LEFT JOIN contents USING (order_id)
LEFT JOIN mail USING (order_id)
