WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, device_id FROM app_log WHERE user_id IS NOT NULL
),
reached AS (
    SELECT DISTINCT user_id AS origin, user_id FROM links
    UNION
    SELECT origin, b.user_id
    FROM reached
    JOIN links a USING (user_id)
    JOIN links b USING (device_id)
    WHERE b.user_id > origin
),
members AS (
    SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id
),
clusters AS (
    SELECT cluster_id, count(DISTINCT user_id) AS n_users, count(DISTINCT device_id) AS n_devices
    FROM members
    JOIN links USING (user_id)
    GROUP BY cluster_id
)
SELECT user_id, cluster_id, n_users, n_devices FROM members JOIN clusters USING (cluster_id)
