WITH deciding AS (
    SELECT e.*, s.db IS NOT NULL AS is_stored
    FROM change_events e
    LEFT JOIN stored_docs s USING (doc_id)
    WHERE doc_id IS NOT NULL AND (op = 'd' OR (op IN ('c', 'r', 'u') AND after_doc IS NOT NULL))
      AND (as_of_ms IS NULL OR source_ts_ms > as_of_ms)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY source_ts_ms DESC, ord DESC, event_id DESC) = 1
)
SELECT doc_id, db, coll, body, as_of_ms, 'kept' AS action
FROM stored_docs
ANTI JOIN deciding USING (doc_id)
UNION ALL
SELECT doc_id, db, coll, after_doc, source_ts_ms, CASE WHEN is_stored THEN 'updated' ELSE 'inserted' END
FROM deciding
WHERE op <> 'd'
