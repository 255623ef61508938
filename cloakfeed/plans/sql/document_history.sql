WITH changes AS (
    SELECT doc_id, event_id, source_ts_ms, ord, op, CASE WHEN op <> 'd' THEN after_doc END AS state
    FROM change_events
    WHERE doc_id IS NOT NULL AND (op = 'd' OR (op IN ('c', 'r', 'u') AND after_doc IS NOT NULL))
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY doc_id ORDER BY source_ts_ms, ord, event_id)
)
SELECT doc_id,
       count(state) OVER in_order AS version_no,
       event_id,
       state AS after_doc,
       source_ts_ms AS valid_from_ms,
       lead(source_ts_ms) OVER in_order AS valid_to_ms,
       coalesce(lead(op) OVER in_order = 'd', false) AS ended_by_delete
FROM changes
WINDOW in_order AS (PARTITION BY doc_id ORDER BY source_ts_ms, ord, event_id)
QUALIFY state IS NOT NULL
