SELECT db, coll,
       count(DISTINCT (rs, source_ts_ms, ord)) AS snapshot_reads,
       count(DISTINCT (rs, source_ts_ms, ord)) FILTER (snapshot_flag = 'incremental') AS incremental_reads,
       count(DISTINCT doc_id) AS documents,
       min(source_ts_ms) AS first_ms,
       max(source_ts_ms) AS last_ms,
       CASE WHEN bool_and(snapshot_flag = 'incremental') THEN 'incremental_only'
            WHEN max(source_ts_ms) FILTER (snapshot_flag = 'last')
                 = max(source_ts_ms) FILTER (snapshot_flag <> 'incremental') THEN 'finished'
            ELSE 'unfinished' END AS state
FROM change_events
WHERE snapshot_flag IN ('true', 'last', 'incremental')
GROUP BY db, coll
