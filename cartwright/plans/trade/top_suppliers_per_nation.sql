WITH suppliers AS (
    SELECT n_nationkey, n_name, s_suppkey, s_name,
           sum(if(isfinite(l_extendedprice), round(l_extendedprice * 100), 0)::BIGINT)::BIGINT
               AS gross_cents
    FROM supplier
    JOIN nation ON s_nationkey = n_nationkey
    LEFT JOIN lineitem ON l_suppkey = s_suppkey
    GROUP BY ALL
)
SELECT n_name,
       (row_number() OVER (PARTITION BY n_nationkey ORDER BY gross_cents DESC, s_suppkey))::INTEGER
           AS supplier_rank,
       s_suppkey, s_name, gross_cents
FROM suppliers
QUALIFY supplier_rank <= 3
