WITH RECURSIVE attempts AS (
    SELECT event_id, 0 AS attempts, NULL::INTEGER AS status, NULL::VARCHAR AS body
    FROM change_events
    WHERE after_doc IS NOT NULL
    UNION ALL
    SELECT a.event_id,
           a.attempts + 1,
           CASE WHEN r.event_id IS NULL THEN 200 ELSE r.status END,
           CASE WHEN r.event_id IS NOT NULL THEN coalesce(r.body, '') END
    FROM attempts a
    LEFT JOIN service_replies r ON r.event_id = a.event_id AND r.attempt = a.attempts + 1
    WHERE a.status IS NULL
)
SELECT event_id, attempts, status,
       status NOT BETWEEN 200 AND 299 AS is_error,
       coalesce(body, '{"token":"' || sha256(after_doc) || '"}') AS after_doc
FROM attempts
JOIN change_events USING (event_id)
WHERE status IS NOT NULL
