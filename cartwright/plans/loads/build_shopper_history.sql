WITH reported AS (
    SELECT user_id, changed_ts AS ts, change_id, op = 'D' AS absent, city, tier FROM shopper_feed
    UNION ALL
    SELECT user_id, signed_up_ts, NULL, false, city, tier FROM shoppers
),
states AS (
    SELECT *
    FROM reported
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY change_id DESC NULLS LAST) = 1
),
turns AS (
    SELECT *
    FROM states
    WINDOW account AS (PARTITION BY user_id ORDER BY ts)
    QUALIFY absent IS DISTINCT FROM lag(absent) OVER account
         OR city IS DISTINCT FROM lag(city) OVER account
         OR tier IS DISTINCT FROM lag(tier) OVER account
)
SELECT user_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to,
       city, tier, valid_to IS NULL AS is_current
FROM turns
QUALIFY NOT absent
