WITH lookups AS (
    SELECT lookup_id,
           min(event_id) AS event_id,
           count(*) AS calls,
           max(attempt) AS last_attempt,
           list(status ORDER BY attempt, call_id)[-1] AS final_status,
           min(started_at) AS began_at,
           max(epoch_ms(started_at) + coalesce(latency_ms, 0)) - epoch_ms(min(started_at)) AS elapsed_ms
    FROM (SELECT DISTINCT * FROM call_traces)
    GROUP BY lookup_id
)
SELECT *,
       event_id IS NOT NULL AND row_number() OVER (PARTITION BY event_id ORDER BY began_at, lookup_id) > 1 AS is_replay
FROM lookups
