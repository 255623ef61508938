WITH windowed AS (
    SELECT url, status, time_bucket(INTERVAL 5 MINUTE, started_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM call_traces)
),
counts AS (
    SELECT url, window_start,
           count(*) AS calls,
           count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 299) AS failures,
           count(*) FILTER (status = 429) AS throttled
    FROM windowed
    GROUP BY url, window_start
)
SELECT *, failures / calls AS failure_rate
FROM counts
