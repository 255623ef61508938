SELECT event_id,
       op,
       '{"token":"' || sha256(after_doc) || '"}' AS after_doc,
       '{"token":"' || sha256(patch_doc) || '"}' AS patch_doc,
       '{"token":"' || sha256(filter_doc) || '"}' AS filter_doc,
       '{"token":"' || sha256(update_description.updated_fields) || '"}' AS updated_fields,
       update_description.removed_fields AS removed_fields,
       list_count([after_doc, patch_doc, filter_doc, update_description.updated_fields])::INTEGER AS masked_fields
FROM change_events
