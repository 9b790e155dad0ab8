WITH messages AS (
    SELECT message_id, received_ts, if(json_valid(payload), payload, NULL) ->> '$.paid_at' AS paid_at,
           try_strptime(paid_at, '%Y-%m-%dT%H:%M:%SZ') AS paid_ts
    FROM payment_inbox
),
records AS (
    SELECT 'app_log' AS feed, [event_id] AS id, event_ts AS own_ts, received_ts FROM app_log
    UNION
    SELECT 'order_feed', [order_id, revision], if(revision = 1, ordered_ts, updated_ts), received_ts
    FROM order_feed
    UNION
    SELECT 'payment_inbox', [message_id],
           if(strftime(paid_ts, '%Y-%m-%dT%H:%M:%SZ') = paid_at, paid_ts, NULL), received_ts
    FROM messages
    UNION
    SELECT 'shopper_feed', [change_id], changed_ts, received_ts FROM shopper_feed
),
counts AS (
    SELECT feed, date_trunc('week', received_ts)::DATE AS week_start,
           CASE WHEN own_ts IS NULL THEN 'no_time'
                WHEN received_ts < own_ts THEN 'from_future'
                WHEN received_ts <= own_ts + INTERVAL 1 MINUTE THEN 'within_minute'
                WHEN received_ts <= own_ts + INTERVAL 1 HOUR THEN 'within_hour'
                WHEN received_ts <= own_ts + INTERVAL 1 DAY THEN 'within_day'
                WHEN received_ts <= own_ts + INTERVAL 7 DAY THEN 'within_week'
                ELSE 'later' END AS band,
           count(*) AS n_records
    FROM records
    GROUP BY ALL
)
SELECT *, n_records / sum(n_records) OVER (PARTITION BY feed, week_start) AS share FROM counts
