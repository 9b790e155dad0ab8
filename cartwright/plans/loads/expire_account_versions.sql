WITH changes AS (
    SELECT *, date_trunc('month', received_ts)::DATE AS month FROM shopper_feed
),
months AS (
    SELECT month AS version_month, row_number() OVER (ORDER BY month DESC) > 2 AS expired
    FROM (SELECT DISTINCT month FROM changes)
),
deciding AS (
    FROM changes JOIN months ON month <= version_month
    QUALIFY row_number() OVER (PARTITION BY version_month, user_id ORDER BY change_id DESC) = 1
),
accounts AS (
    SELECT version_month, expired, email FROM deciding WHERE op <> 'D'
    UNION ALL
    SELECT version_month, expired, email
    FROM (FROM shoppers, months) ANTI JOIN deciding USING (version_month, user_id)
),
purged AS (
    SELECT email AS purged_email FROM accounts GROUP BY email HAVING bool_and(expired)
),
totals AS (
    SELECT version_month, count(*) AS n, count(DISTINCT purged_email) AS n_purged
    FROM accounts LEFT JOIN purged ON email = purged_email
    GROUP BY ALL
)
SELECT version_month, coalesce(n, 0) AS n_accounts, expired,
       CASE WHEN expired THEN 0 ELSE coalesce(n, 0) END AS n_readable,
       coalesce(n_purged, 0) AS n_emails_purged
FROM months LEFT JOIN totals USING (version_month)
