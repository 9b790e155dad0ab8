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
)
SELECT product_id, coalesce(price, list_price) AS price, stock, upload_line_id,
       count(upload_line_id) OVER (PARTITION BY product_id) AS n_lines
FROM products
LEFT JOIN valid
       ON code = translate(sku, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY uploaded_ts DESC, upload_line_id DESC
) = 1
