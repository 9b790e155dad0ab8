WITH RECURSIVE walks AS (
    SELECT category_id, parent_id AS next_id, [category_id] AS ids, category_name AS category_path
    FROM categories
    UNION ALL
    SELECT walks.category_id, parent.parent_id, list_append(ids, parent.category_id),
           parent.category_name || ' > ' || category_path
    FROM walks
    JOIN categories parent ON parent.category_id = next_id
    WHERE NOT list_contains(ids, next_id)
),
paths AS (
    SELECT category_id, (max(len(ids)) - 1)::INTEGER AS depth,
           arg_max(category_path, len(ids)) AS category_path
    FROM walks
    GROUP BY category_id
),
branches AS (
    SELECT ids[-1] AS category_id, count(DISTINCT product_id) AS n_products,
           coalesce(sum(quantity * unit_price::DECIMAL(28, 2))
               FILTER (quantity > 0 AND unit_price > 0), 0) AS ordered_value
    FROM walks
    LEFT JOIN products USING (category_id)
    LEFT JOIN order_lines USING (product_id)
    GROUP BY 1
)
SELECT * FROM paths JOIN branches USING (category_id)
