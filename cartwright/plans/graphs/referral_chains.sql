WITH RECURSIVE chains AS (
    SELECT user_id, [user_id] AS line
    FROM shoppers
    WHERE referrer_id IS NULL OR referrer_id NOT IN (SELECT user_id FROM shoppers)
    UNION ALL
    SELECT invited.user_id, list_append(line, invited.user_id)
    FROM chains
    JOIN shoppers invited ON invited.referrer_id = chains.user_id
),
followings AS (
    SELECT user_id, count(*) - 1 AS n_descendants
    FROM (SELECT unnest(line) AS user_id FROM chains)
    GROUP BY user_id
)
SELECT user_id, line[1] AS root_id, (len(line) - 1)::INTEGER AS depth, n_descendants,
       line IS NULL AS circular
FROM shoppers
LEFT JOIN chains USING (user_id)
LEFT JOIN followings USING (user_id)
