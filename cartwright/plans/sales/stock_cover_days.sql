WITH records AS (
    SELECT upload_line_id, uploaded_ts,
           [trim(replace(regexp_replace(trim(field), '^"|"$', '', 'g'), '""', '"'))
            FOR field IN regexp_extract_all(raw_line || ',', '( *"(?:[^"]|"")*" *|[^,"]*),', 1)
           ] AS fields
    FROM price_uploads
    WHERE regexp_full_match(raw_line || ',', '(( *"([^"]|"")*" *|[^,"]*),){4}')
),
valid AS (
    SELECT upload_line_id, uploaded_ts,
           translate(fields[1], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
           try_cast(fields[2] AS DECIMAL(12, 2)) AS price,
           try_cast(fields[3] AS INTEGER) AS stock
    FROM records
    WHERE regexp_full_match(fields[2], '\d{1,10}(\.\d{1,2})?') AND price > 0
      AND regexp_full_match(fields[3], '\d{1,9}')
),
orders AS (
    FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
),
recent AS (
    SELECT order_id FROM orders
    WHERE status IN ('paid', 'shipped', 'delivered')
    QUALIFY ordered_ts::DATE > max(ordered_ts::DATE) OVER () - 28
),
units AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM order_lines JOIN recent USING (order_id)
    WHERE quantity > 0
    GROUP BY product_id
)
SELECT product_id, stock, uploaded_ts, coalesce(units, 0) AS units_sold,
       28 * stock::DOUBLE / units AS cover_days
FROM products
LEFT JOIN units USING (product_id)
LEFT JOIN valid
       ON code = translate(sku, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY uploaded_ts DESC, upload_line_id DESC
) = 1
