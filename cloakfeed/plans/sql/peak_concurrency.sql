WITH calls AS (
    SELECT DISTINCT * FROM call_traces WHERE latency_ms > 0
),
steps AS (
    SELECT job_id, task_id, started_at AS instant, 1 AS step FROM calls
    UNION ALL
    SELECT job_id, task_id, started_at + to_milliseconds(latency_ms), -1 FROM calls
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY job_id, task_id ORDER BY instant) AS in_flight FROM steps
),
peaks AS (
    SELECT job_id, task_id,
           count(*) // 2 AS calls,
           max(in_flight)::BIGINT AS peak,
           first(instant ORDER BY in_flight DESC, instant) AS peak_at
    FROM levels
    GROUP BY job_id, task_id
)
SELECT peaks.*, coalesce(async_capacity, 100) AS capacity, peak >= coalesce(async_capacity, 100) AS saturated
FROM peaks
LEFT JOIN job_settings USING (job_id)
