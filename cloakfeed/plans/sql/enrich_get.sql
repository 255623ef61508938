SELECT event_id, url, '{"token":"' || sha256(url) || '"}' AS response
FROM (
    SELECT event_id, 'https://vault.example/docs/' || url_encode(db) || '/' || url_encode(coll) || '/' || doc_id AS url
    FROM change_events
)
