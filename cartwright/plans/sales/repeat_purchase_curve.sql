WITH sales AS (
    SELECT user_id, ordered_ts::DATE AS bought_on
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
        AND status IN ('paid', 'shipped', 'delivered')
),
buyers AS (
    SELECT coalesce(channel, 'unknown') AS channel,
           list_sort(list(DISTINCT bought_on)) AS dates
    FROM sales
    LEFT JOIN shoppers USING (user_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, shoppers.channel
),
spans AS (
    SELECT channel, len(dates) > 1 AS returned,
           (coalesce(dates[2], (SELECT max(bought_on) FROM sales)) - dates[1])::INTEGER AS days
    FROM buyers
),
steps AS (
    SELECT step.channel, step.days, count(*) AS n_waiting,
           count(*) FILTER (spans.returned AND spans.days = step.days) AS n_returned
    FROM (SELECT DISTINCT channel, days FROM spans WHERE returned) AS step
    JOIN spans ON spans.channel = step.channel AND spans.days >= step.days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - n_returned / n_waiting) OVER (PARTITION BY channel ORDER BY days)
              AS repeat_share
FROM steps
