SELECT txn.id AS txn_id, txn.total_order AS total_order, event_id, db, coll, source_ts_ms
FROM change_events
WHERE txn.id IS NOT NULL AND txn.total_order >= 1
QUALIFY event_id = min(event_id) OVER (PARTITION BY txn.id, txn.total_order)
