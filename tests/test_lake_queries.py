"""Test the lake queries against brute-force reference implementations."""

from collections import Counter
from cloakfeed.plans import lake
from tests.support.awkward import LAST_MS_OF_9999
from tests.support.brute_force import (
    from_epoch_ms,
    group_rows,
    hour_folder,
    parse_json_object,
    size,
)
from tests.support.tables import assert_same_rows, collect_rows


def source_position(row):
    return row["rs"], row["source_ts_ms"], row["ord"]


def test_output_file_size_and_count_are_bounded(spark, tables):
    (report,) = collect_rows(lake.write_bounded_files(spark, tables.folder))
    assert report["envelopes"] == len(tables.changes)
    assert report["largest_bytes"] <= 2 << 20
    assert report["files"] <= 4 + report["total_bytes"] // (256 << 10)


def test_repartition_by_event_hour(spark, tables):
    assignments = [
        {
            "old": row["folder"],
            "folder": (
                hour_folder(from_epoch_ms(ms))
                if 0 < ms <= LAST_MS_OF_9999
                else row["folder"]
            ),
        }
        for row in tables.lake_records
        for ms in [row["source_ts_ms"]]
    ]
    expected = [
        {
            **key,
            "records": len(rows),
            "moved": sum(row["old"] != row["folder"] for row in rows),
            "old_folders": len({row["old"] for row in rows}),
        }
        for key, rows in group_rows(assignments, "folder")
    ]
    assert_same_rows(lake.rebucket_by_event_hour(spark, tables.folder), expected)


def test_reconcile_feed_with_lake(spark, tables):
    databases = {record["db"] for record in tables.lake_records}
    events = [
        event
        for event in tables["change_events"]
        if event["after_doc"] is not None and event["db"] in databases
    ]
    feed_counts = Counter(map(source_position, events))
    lake_counts = Counter(map(source_position, tables.lake_records))
    expected = [
        {
            **dict(zip(("rs", "source_ts_ms", "ord"), key)),
            "expected": feed_counts[key],
            "found": lake_counts[key],
            "verdict": (
                "missing"
                if lake_counts[key] < feed_counts[key]
                else "repeated" if feed_counts[key] else "stray"
            ),
        }
        for key in feed_counts.keys() | lake_counts.keys()
        if feed_counts[key] != lake_counts[key]
    ]
    assert_same_rows(lake.reconcile_feed_with_lake(spark, tables.folder), expected)


def test_audit_lake_documents(spark, tables):
    def classify_document(text):
        document = parse_json_object(text) or {}
        if text is None or (
            list(document) == ["token"] and isinstance(document["token"], str)
        ):
            return None
        if text == "":
            return "empty"
        if "_id" in document:
            return "unmasked"
        return "error_page" if "error" in document or text[0] == "<" else "other"

    expected = [
        {**record, "finding": finding, "after_bytes": size(record["after_doc"])}
        for record in tables.lake_records
        if (finding := classify_document(record["after_doc"]))
    ]
    assert_same_rows(lake.audit_lake_documents(spark, tables.folder), expected)
