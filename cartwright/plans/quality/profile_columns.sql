WITH cells AS (
    SELECT 'p_partkey' AS source, p_partkey::VARCHAR AS cell, p_partkey::DOUBLE AS number,
           NULL::VARCHAR AS text
    FROM part
    UNION ALL SELECT 'p_name', p_name, NULL, p_name FROM part
    UNION ALL SELECT 'p_brand', p_brand, NULL, p_brand FROM part
    UNION ALL SELECT 'p_type', p_type, NULL, p_type FROM part
    UNION ALL SELECT 'p_size', p_size::VARCHAR, p_size, NULL FROM part
    UNION ALL
    SELECT 'p_retailprice', if(p_retailprice = 0, '0', p_retailprice::VARCHAR), p_retailprice, NULL
    FROM part
)
SELECT column_name, count(source) AS n_rows, count(source) - count(cell) AS n_null,
       count(DISTINCT cell) AS n_distinct,
       min(number) FILTER (NOT isnan(number)) AS min_number,
       max(number) FILTER (NOT isnan(number)) AS max_number,
       min(text) AS min_text, max(text) AS max_text
FROM (
    VALUES ('p_partkey'), ('p_name'), ('p_brand'), ('p_type'), ('p_size'), ('p_retailprice')
) AS names (column_name)
LEFT JOIN cells ON source = column_name
GROUP BY column_name
