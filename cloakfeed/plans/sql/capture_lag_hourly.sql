WITH hours AS (
    SELECT rs,
           make_timestamp(source_ts_ms // 3600000 * 3600000000) AS hour_start,
           count(*) AS events,
           count(*) FILTER (ts_ms IS NULL) AS "unknown",
           count(*) FILTER (ts_ms < source_ts_ms) AS clock_skewed,
           list_sort(list(ts_ms - source_ts_ms) FILTER (ts_ms >= source_ts_ms)) AS lags
    FROM change_events
    GROUP BY ALL
)
SELECT * EXCLUDE (lags),
       lags[(len(lags) * 50 + 99) // 100] AS p50_ms,
       lags[(len(lags) * 95 + 99) // 100] AS p95_ms,
       lags[-1] AS max_ms
FROM hours
