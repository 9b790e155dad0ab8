SELECT order_id, revision, user_id, status, total, ordered_ts,
       min(updated_ts) FILTER (status = 'paid') OVER revisions AS paid_ts,
       min(updated_ts) FILTER (status = 'shipped') OVER revisions AS shipped_ts,
       min(updated_ts) FILTER (status = 'delivered') OVER revisions AS delivered_ts,
       count(DISTINCT revision) OVER revisions AS n_revisions
FROM order_feed
WINDOW revisions AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
