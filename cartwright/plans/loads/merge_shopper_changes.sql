WITH deciding AS (
    SELECT *
    FROM shopper_feed
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) = 1
)
SELECT user_id, email, city, tier, change_id AS last_change_id
FROM deciding
WHERE op <> 'D'
UNION ALL
SELECT user_id, email, city, tier, NULL
FROM shoppers
WHERE user_id NOT IN (SELECT user_id FROM deciding)
