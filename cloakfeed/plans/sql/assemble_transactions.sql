WITH members AS (
    SELECT txn.id AS txn_id, txn.total_order AS total_order, event_id, db, coll, source_ts_ms
    FROM change_events
    WHERE txn.id IS NOT NULL AND txn.total_order >= 1
    QUALIFY event_id = min(event_id) OVER (PARTITION BY txn.id, txn.total_order)
)
SELECT txn_id,
       count(*) AS members,
       list(event_id ORDER BY total_order) AS event_ids,
       max(total_order) AS highest_order,
       count(*) < max(total_order) AS has_gap,
       count(DISTINCT (db, coll)) AS collections,
       min(source_ts_ms) AS first_source_ms
FROM members
GROUP BY txn_id
