SELECT event_id, db, coll, received_at
FROM change_events e
WHERE after_doc IS NOT NULL
  AND NOT EXISTS (
      SELECT 1
      FROM call_traces c
      WHERE c.event_id = e.event_id
        AND c.status BETWEEN 200 AND 299
        AND c.started_at >= e.received_at
        AND c.started_at + to_milliseconds(coalesce(c.latency_ms, 0)) <= e.received_at + INTERVAL 120 SECOND
  )
