WITH calls AS (
    SELECT DISTINCT call_id, url, event_id,
           date_trunc('minute', started_at) AS minute_start,
           status IS NULL OR status NOT BETWEEN 200 AND 299 AS failed
    FROM call_traces
),
bad_minutes AS (
    SELECT url, minute_start,
           minute_start - to_minutes(row_number() OVER (PARTITION BY url ORDER BY minute_start)) AS run
    FROM calls
    GROUP BY url, minute_start
    HAVING count(*) >= 3 AND 2 * count(*) FILTER (failed) >= count(*)
)
SELECT url,
       min(minute_start) AS outage_start,
       max(minute_start) + INTERVAL 1 MINUTE AS outage_end,
       count(*) AS calls,
       count(*) FILTER (failed) AS failures,
       count(DISTINCT event_id) FILTER (failed) AS events_hit
FROM calls
JOIN bad_minutes USING (url, minute_start)
GROUP BY url, run
HAVING count(DISTINCT minute_start) >= 2
