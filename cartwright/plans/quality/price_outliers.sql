WITH quartiles AS (
    SELECT product_id,
           list(unit_price ORDER BY unit_price)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(unit_price ORDER BY unit_price)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM order_lines
    WHERE unit_price IS NOT NULL
    GROUP BY product_id
    HAVING count(*) >= 10
)
SELECT line_id, product_id, unit_price, q1, q3, if(unit_price < q1, 'low', 'high') AS side
FROM order_lines
JOIN quartiles USING (product_id)
WHERE unit_price NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
