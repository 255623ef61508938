SELECT db, coll,
       make_timestamp(source_ts_ms // 3600000 * 3600000000) AS hour_start,
       count(*) AS events,
       count(*) FILTER (op = 'c') AS creates,
       count(*) FILTER (op = 'r') AS snapshot_reads,
       count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes,
       count(*) FILTER (op IS NULL OR op NOT IN ('c', 'r', 'u', 'd')) AS other_ops,
       coalesce(sum(strlen(after_doc)), 0)::BIGINT AS document_bytes
FROM change_events
GROUP BY ALL
