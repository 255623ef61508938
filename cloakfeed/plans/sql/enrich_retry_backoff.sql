WITH RECURSIVE attempts AS (
    SELECT event_id, 0 AS attempt, 0::BIGINT AS waited_ms, 0::BIGINT AS wait_ms, NULL::INTEGER AS status
    FROM change_events
    WHERE after_doc IS NOT NULL
    UNION ALL
    SELECT a.event_id,
           a.attempt + 1,
           a.waited_ms + a.wait_ms,
           CASE WHEN a.attempt = 0 THEN 1000 ELSE least(a.wait_ms * 6 // 5, 300000) END,
           CASE WHEN r.event_id IS NULL THEN 200 ELSE r.status END
    FROM attempts a
    LEFT JOIN service_replies r ON r.event_id = a.event_id AND r.attempt = a.attempt + 1
    WHERE a.status IS NULL OR a.status IN (408, 429) OR a.status BETWEEN 500 AND 599
),
lookups AS (
    SELECT *, CASE WHEN status BETWEEN 200 AND 299 THEN 'ok' ELSE 'rejected' END AS outcome
    FROM attempts
    QUALIFY attempt = max(attempt) OVER (PARTITION BY event_id)
)
SELECT e.event_id,
       coalesce(l.outcome, 'skipped') AS outcome,
       coalesce(l.attempt, 0) AS attempts,
       coalesce(l.waited_ms, 0) AS waited_ms,
       l.status,
       CASE WHEN l.outcome = 'ok' AND r.event_id IS NULL THEN '{"token":"' || sha256(e.after_doc) || '"}'
            WHEN l.outcome = 'ok' THEN coalesce(r.body, '') END AS after_doc
FROM change_events e
LEFT JOIN lookups l ON l.event_id = e.event_id
LEFT JOIN service_replies r ON r.event_id = l.event_id AND r.attempt = l.attempt
