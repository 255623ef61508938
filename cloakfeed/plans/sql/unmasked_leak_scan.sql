WITH texts AS (
    SELECT event_id, db, coll,
           unnest(['patch_doc', 'filter_doc', 'updated_fields']) AS place,
           unnest([patch_doc, filter_doc, update_description.updated_fields]) AS text
    FROM change_events
),
found AS (
    SELECT *, unnest(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS address
    FROM texts
)
SELECT event_id, place, db, coll, count(*)::INTEGER AS matches, count(DISTINCT lower(address))::INTEGER AS addresses
FROM found
GROUP BY ALL
