WITH gaps AS (
    SELECT rs, received_at, source_ts_ms,
           received_at > lag(received_at) OVER (PARTITION BY rs ORDER BY received_at) + INTERVAL 60 SECOND AS opens
    FROM change_events
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rs ORDER BY received_at) AS period FROM gaps
)
SELECT rs,
       min(received_at) AS first_at,
       max(received_at) AS last_at,
       count(*) AS events,
       max(source_ts_ms) AS newest_source_ms
FROM numbered
GROUP BY rs, period
