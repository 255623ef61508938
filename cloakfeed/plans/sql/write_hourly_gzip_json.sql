SELECT strftime(received_at, 'year=%Y/month=%m/day=%d/hour=%H') AS folder,
       count(*) AS envelopes,
       count(*) FILTER (after_doc IS NULL) AS null_afters,
       coalesce(sum(strlen(after_doc)), 0)::BIGINT AS after_bytes,
       min(source_ts_ms) AS first_source_ms,
       max(source_ts_ms) AS last_source_ms
FROM change_events
GROUP BY folder
