SELECT event_id,
       to_json({
           'schema': NULL,
           'payload': {
               'patch': patch_doc,
               'filter': filter_doc,
               'op': op,
               'updateDescription': CASE WHEN update_description IS NOT NULL THEN {
                   'removedFields': update_description.removed_fields,
                   'updatedFields': update_description.updated_fields,
                   'truncatedArrays': update_description.truncated_arrays
               } END,
               'after': after_doc,
               'source': {
                   'ord': ord, 'rs': rs, 'h': h::VARCHAR, 'txnNumber': txn_number::VARCHAR, 'stxnid': stxnid,
                   'collection': coll, 'version': connector_version, 'lsid': lsid, 'sequence': seq,
                   'connector': connector, 'name': origin, 'tord': tord::VARCHAR, 'ts_ms': source_ts_ms,
                   'snapshot': CASE WHEN snapshot_flag IN ('true', 'last', 'incremental') THEN true
                                    WHEN snapshot_flag = 'false' THEN false END,
                   'db': db
               },
               'ts_ms': coalesce(ts_ms, 0),
               'transaction': CASE WHEN txn IS NOT NULL THEN concat(to_json(txn)) END
           }
       })::VARCHAR AS envelope
FROM change_events
