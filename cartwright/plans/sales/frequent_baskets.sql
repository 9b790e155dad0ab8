WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL
),
holders AS (
    SELECT order_id, [product_id] AS items FROM contents
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM holders
    JOIN contents USING (order_id)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 5
),
bundles AS (
    SELECT items, count(*) AS n_baskets FROM holders WHERE len(items) > 1 GROUP BY items
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INTEGER AS set_size, n_baskets,
       NOT EXISTS (
           SELECT 1
           FROM bundles larger
           WHERE len(larger.items) > len(bundles.items)
             AND list_has_all(larger.items, bundles.items)
       ) AS is_maximal
FROM bundles
