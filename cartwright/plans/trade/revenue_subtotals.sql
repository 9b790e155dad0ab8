SELECT (grouping(p_type) + grouping(p_brand))::INTEGER AS total_level, p_type, p_brand,
       count(*) AS n_lines,
       sum(if(isfinite(l_extendedprice), round(l_extendedprice * 100), 0)::BIGINT)::BIGINT
           AS gross_cents
FROM lineitem
LEFT JOIN part ON l_partkey = p_partkey
GROUP BY ROLLUP (p_type, p_brand)
HAVING count(*) > 0
