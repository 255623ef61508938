WITH endpoints AS (
    SELECT client_lib, http_method, url,
           count(*) AS calls,
           count(DISTINCT lookup_id) AS lookups,
           count(*) FILTER (attempt > 1) AS retries,
           count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 299) AS failures,
           avg(queue_ms) AS mean_queue_ms,
           list_sort(list(latency_ms) FILTER (latency_ms IS NOT NULL)) AS latencies
    FROM (SELECT DISTINCT * FROM call_traces)
    GROUP BY ALL
)
SELECT * EXCLUDE (latencies),
       latencies[(len(latencies) * 50 + 99) // 100] AS p50_ms,
       latencies[(len(latencies) * 95 + 99) // 100] AS p95_ms,
       latencies[(len(latencies) * 99 + 99) // 100] AS p99_ms,
       latencies[-1] AS max_ms
FROM endpoints
