WITH arrivals AS (
    SELECT rs, greatest(max(source_ts_ms) OVER earlier - source_ts_ms, 0) AS behind_ms
    FROM change_events
    WINDOW earlier AS (PARTITION BY rs ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT rs,
       count(*) AS events,
       count(*) FILTER (behind_ms > 0) AS late,
       count(*) FILTER (behind_ms > 60000) AS late_over_minute,
       count(*) FILTER (behind_ms > 3600000) AS late_over_hour,
       max(behind_ms) AS max_behind_ms
FROM arrivals
GROUP BY rs
