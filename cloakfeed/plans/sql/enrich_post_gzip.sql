SELECT event_id,
       after_doc IS NOT NULL AS called,
       '{"token":"' || sha256(after_doc) || '"}' AS after_doc,
       op, patch_doc, filter_doc, update_description.updated_fields AS updated_fields, ts_ms
FROM change_events
