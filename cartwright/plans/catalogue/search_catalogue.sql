WITH titles AS (
    SELECT product_id, regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+') AS words,
           count(*) OVER () AS n_titles, avg(len(words)) OVER () AS mean_length
    FROM products
    WHERE len(words) > 0
),
uses AS (
    SELECT product_id, word, n_titles, len(words) / mean_length AS relative_length, count(*) AS f
    FROM titles, unnest(words) AS listed(word)
    GROUP BY ALL
),
postings AS (
    SELECT product_id, word, count(*) OVER (PARTITION BY word) AS n,
           ln(1 + (n_titles - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * relative_length)
               AS score
    FROM uses
),
searches AS (
    SELECT DISTINCT
           list_sort(list_distinct(regexp_extract_all(lower(fields ->> '$.q'), '[\p{L}\p{Nd}]+')))
               AS words
    FROM (SELECT if(json_valid(props), props, NULL) AS fields FROM app_log
          WHERE event_name = 'search')
    WHERE json_type(fields, '$.q') = 'VARCHAR'
),
scored AS (
    SELECT array_to_string(words, ' ') AS search_words, product_id, sum(score) AS score
    FROM (SELECT words, unnest(words) AS word FROM searches)
    JOIN postings USING (word)
    GROUP BY ALL
)
SELECT search_words,
       (row_number() OVER (
           PARTITION BY search_words ORDER BY round(score, 6) DESC, product_id
       ))::INTEGER AS result_rank,
       product_id, score
FROM scored
QUALIFY result_rank <= 10
