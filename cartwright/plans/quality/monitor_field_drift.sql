WITH events AS (
    SELECT DISTINCT event_id, date_trunc('week', received_ts)::DATE AS week_start, event_name,
           context.platform, context.app_version, load_ms
    FROM app_log
), marked AS (
    SELECT *, week_start < min(week_start) OVER () + 28 AS in_baseline FROM events
), load_times AS (
    SELECT list(load_ms ORDER BY load_ms) AS sorted
    FROM marked WHERE in_baseline AND load_ms IS NOT NULL
), cuts AS (
    SELECT [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS deciles FROM load_times
), binned AS (
    SELECT week_start, in_baseline,
           unnest(['event_name', 'platform', 'app_version', 'load_ms']) AS field_name,
           unnest([event_name, platform, app_version,
                   CASE WHEN load_ms IS NOT NULL
                        THEN len([d FOR d IN deciles IF d < load_ms])::VARCHAR END]) AS bin
    FROM marked, cuts
), bins AS (
    SELECT later.week_start, field_name, bin,
           count(*) FILTER (NOT in_baseline) AS n, count(*) FILTER (in_baseline) AS n_baseline
    FROM (SELECT DISTINCT week_start FROM marked WHERE NOT in_baseline) later
    JOIN binned ON in_baseline OR binned.week_start = later.week_start
    GROUP BY ALL
), shares AS (
    SELECT *, (n + 0.5)::DOUBLE / sum(n + 0.5) OVER field AS w,
           (n_baseline + 0.5)::DOUBLE / sum(n_baseline + 0.5) OVER field AS b
    FROM bins
    WINDOW field AS (PARTITION BY week_start, field_name)
)
SELECT week_start, field_name, sum(n)::BIGINT AS n_events,
       coalesce(sum(n) FILTER (n_baseline = 0), 0)::BIGINT AS n_unseen,
       sum((w - b) * ln(w / b)) AS psi
FROM shares
GROUP BY week_start, field_name
