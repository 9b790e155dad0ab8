SELECT unnest(['csv', 'json', 'orc']) AS file_format, *
FROM (
    SELECT date_trunc('month', written_ts)::DATE AS review_month,
           count(*) AS n_reviews,
           count(*) FILTER (body IS NULL) AS n_null_bodies,
           count(*) FILTER (body = '') AS n_empty_bodies,
           coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
           coalesce(sum(strlen(title)), 0)::BIGINT AS title_bytes,
           coalesce(sum(stars), 0)::BIGINT AS star_sum
    FROM reviews
    LEFT JOIN products USING (product_id)
    GROUP BY 1
)
