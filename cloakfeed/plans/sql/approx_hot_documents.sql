SELECT doc_id, count(*) AS calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM change_events
WHERE doc_id IS NOT NULL AND after_doc IS NOT NULL
GROUP BY doc_id
QUALIFY calls * 500 >= total_calls
