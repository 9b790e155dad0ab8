WITH searches AS (
    SELECT DISTINCT event_id, device_id, event_ts, if(json_valid(props), props, NULL) AS fields
    FROM app_log
    WHERE event_name = 'search' AND event_ts IS NOT NULL
),
terms AS (
    SELECT date_trunc('week', event_ts)::DATE AS week_start,
           trim(regexp_replace(lower(fields ->> '$.q'), '[[:space:]]+', ' ', 'g'), ' ') AS term,
           count(*) AS n_searches,
           count(DISTINCT device_id) AS n_devices,
           count(*) FILTER (json_type(fields, '$.hits') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND try_cast(fields ->> '$.hits' AS DOUBLE) = 0) AS n_no_hits
    FROM searches
    WHERE json_type(fields, '$.q') = 'VARCHAR'
    GROUP BY 1, 2
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY n_searches DESC, term))::INTEGER
           AS term_rank,
       term, n_searches, n_devices, n_no_hits
FROM terms
WHERE term <> ''
QUALIFY term_rank <= 20
