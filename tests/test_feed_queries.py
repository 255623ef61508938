"""Test the typed-feed and call-trace queries that SQL cannot express against brute-force reference implementations."""

from collections import Counter, defaultdict

from cloakfeed.plans import calls, feed
from tests.support.brute_force import (
    from_epoch_ms,
    to_compact_json,
    group_rows,
    parse_json_object,
    json_type,
    canonicalize_json,
    percentile,
)
from tests.support.tables import assert_same_rows, collect_rows


def extract_field_edits(event):
    patch = parse_json_object(event["patch_doc"]) or {}
    description = event["update_description"] or {}
    for updated_fields in (
        patch.get("$set"),
        parse_json_object(description.get("updated_fields")),
    ):
        if isinstance(updated_fields, dict):
            yield from (("set", name, value) for name, value in updated_fields.items())
    if isinstance(patch.get("$unset"), dict):
        yield from (("removed", name, None) for name in patch["$unset"])
    yield from (
        ("removed", name, None) for name in description.get("removed_fields") or []
    )
    yield from (
        ("truncated", item["field"], item["size"])
        for item in description.get("truncated_arrays") or []
        if item
    )


def test_partial_updates_match_sequential_replay(spark, tables):
    documents = {
        row["doc_id"]: parse_json_object(row["body"]) for row in tables["stored_docs"]
    }
    as_of = {
        row["doc_id"]: row["as_of_ms"]
        for row in tables["stored_docs"]
        if row["as_of_ms"] is not None
    }
    for event in sorted(
        tables["change_events"],
        key=lambda row: (row["source_ts_ms"], row["ord"], row["event_id"]),
    ):
        doc_id = event["doc_id"]
        if doc_id is None or event["source_ts_ms"] <= as_of.get(doc_id, -1):
            continue
        if event["op"] == "d":
            documents[doc_id] = None
        elif event["op"] in ("c", "r", "u") and event["after_doc"] is not None:
            documents[doc_id] = parse_json_object(event["after_doc"])
        elif event["op"] == "u" and (document := documents.get(doc_id)) is not None:
            for action, name, value in extract_field_edits(event):
                if action == "set":
                    document[name] = value
                elif action == "removed":
                    document.pop(name, None)
                elif (
                    isinstance(document.get(name), list)
                    and value is not None
                    and value >= 0
                ):
                    document[name] = document[name][:value]
    expected = [
        {
            "doc_id": doc_id,
            "field_name": name,
            "json_type": json_type(value),
            "string_value": value if isinstance(value, str) else None,
            "number_value": (
                float(value.spelling) if json_type(value) == "number" else None
            ),
            "array_length": len(value) if isinstance(value, list) else None,
            "value_json": to_compact_json(value),
        }
        for doc_id, document in documents.items()
        for name, value in (document or {}).items()
    ]
    assert_same_rows(
        feed.apply_partial_updates(spark, tables.folder),
        expected,
        value_json=canonicalize_json,
    )


def test_updated_field_counts(spark, tables):
    edits = [
        {**event, "action": action, "field_name": name}
        for event in tables["change_events"]
        for action, name in {edit[:2] for edit in extract_field_edits(event)}
        if event["op"] == "u" and name is not None
    ]
    expected = [
        {
            **key,
            "events": len(rows),
            "documents": len({row["doc_id"] for row in rows} - {None}),
        }
        for key, rows in group_rows(edits, "db", "coll", "field_name", "action")
    ]
    assert_same_rows(feed.updated_field_counts(spark, tables.folder), expected)


def test_document_path_profile(spark, tables):
    def walk_paths(path, value):
        children = []
        if isinstance(value, dict):
            children = [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            children = [(f"{path}[]", child) for child in value]
        for child_path, child in children:
            yield child_path, json_type(child)
            yield from walk_paths(child_path, child)

    path_counts = [
        {
            "db": event["db"],
            "coll": event["coll"],
            "path": path,
            "json_type": value_type,
            "count": count,
        }
        for event in tables["change_events"]
        for (path, value_type), count in Counter(
            walk_paths("$", parse_json_object(event["after_doc"]))
        ).items()
    ]
    expected = [
        {**key, "occurrences": sum(row["count"] for row in rows), "events": len(rows)}
        for key, rows in group_rows(path_counts, "db", "coll", "path", "json_type")
    ]
    assert_same_rows(feed.document_path_profile(spark, tables.folder), expected)


def test_replay_groups_match_connected_components(spark, tables):
    docs_by_txn = defaultdict(set)
    txns_by_doc = defaultdict(set)
    for event in tables["change_events"]:
        if (txn_id := (event["txn"] or {}).get("id")) is not None:
            docs_by_txn[txn_id] |= {event["doc_id"]} - {None}
            txns_by_doc[event["doc_id"]].add(txn_id)
    expected = {}
    for root in sorted(docs_by_txn):
        component, frontier = set(), {root} - expected.keys()
        while frontier:
            component |= frontier
            frontier = {
                other
                for txn in frontier
                for doc in docs_by_txn[txn]
                for other in txns_by_doc[doc]
            } - component
        expected |= {
            txn: {"txn_id": txn, "group_id": root, "group_size": len(component)}
            for txn in component
        }
    assert_same_rows(
        feed.transaction_replay_groups(spark, tables.folder), expected.values()
    )


def test_distinct_document_estimates_are_within_tolerance(spark, tables):
    doc_ids_by_group = defaultdict(list)
    for event in (
        event for event in tables["change_events"] if event["doc_id"] is not None
    ):
        db = event["db"]
        coll = event["coll"]
        day = from_epoch_ms(event["source_ts_ms"]).date()
        for key in (
            ("day", db, coll, day),
            ("collection", db, coll, None),
            ("all", None, None, None),
        ):
            doc_ids_by_group[key].append(event["doc_id"])
    for row in collect_rows(feed.approx_distinct_documents(spark, tables.folder)):
        doc_ids = doc_ids_by_group.pop(
            (row["grain"], row["db"], row["coll"], row["change_date"])
        )
        assert row["events"] == len(doc_ids)
        assert abs(row["documents"] - len(set(doc_ids))) <= max(
            2, 0.05 * len(set(doc_ids))
        )
    assert not doc_ids_by_group


def test_latency_estimates_are_within_one_percentile(spark, tables):
    latencies_by_group = defaultdict(list)
    for call in {
        call["call_id"]: call
        for call in tables["call_traces"]
        if call["latency_ms"] is not None
    }.values():
        for hour in (
            None,
            call["started_at"].replace(minute=0, second=0, microsecond=0),
        ):
            latencies_by_group[call["url"], hour].append(call["latency_ms"])
    for row in collect_rows(calls.approx_latency_percentiles(spark, tables.folder)):
        latencies = latencies_by_group.pop((row["url"], row["hour_start"]))
        assert row["calls"] == len(latencies)
        for percent in (50, 90, 99):
            assert (
                percentile(latencies, percent - 1)
                <= row[f"p{percent}_ms"]
                <= percentile(latencies, percent + 1)
            )
    assert not latencies_by_group
