"""Test the raw-line queries against brute-force reference implementations."""

import dataclasses

from cloakfeed.plans import envelopes, streams
from tests.support.brute_force import (
    walk_fields,
    to_compact_json,
    group_rows,
    is_visible,
    canonicalize_json,
    masked,
    size,
)
from tests.support.tables import assert_same_rows


def test_decode_envelopes(spark, tables):
    assert_same_rows(
        envelopes.decode_envelopes(spark, tables.folder),
        tables.changes,
        update_description=canonicalize_json,
    )


def test_validate_envelopes(spark, tables):
    expected = [
        {**row, "reason": row["verdict"].reason, "is_valid": not row["verdict"].reason}
        for row in tables.lines
    ]
    assert_same_rows(envelopes.validate_envelopes(spark, tables.folder), expected)


def test_validate_envelopes_strict(spark, tables):
    def get_rejection_reason(verdict):
        if verdict.reason:
            return "invalid"
        payload = verdict.written["payload"]
        if payload["source"].get("snapshot") in ("last", "incremental"):
            return "snapshot_word"
        if isinstance(payload.get("transaction"), dict):
            return "transaction_object"
        return "null_after" if payload.get("after") is None else None

    expected = [
        {**row, "reason": reason}
        for row in tables.lines
        if (reason := get_rejection_reason(row["verdict"]))
    ]
    assert_same_rows(
        envelopes.validate_envelopes_strict(spark, tables.folder), expected
    )


def test_normalize_envelopes(spark, tables):
    expected = [
        {
            **change,
            "envelope": to_compact_json(change["verdict"].decoded),
            "ord_json": to_compact_json(change["ord"]),
            "snapshot_json": to_compact_json(change["is_snapshot"]),
            "h_json": to_compact_json(change["h"]),
        }
        for change in tables.changes
    ]
    assert_same_rows(
        envelopes.normalize_envelopes(spark, tables.folder),
        expected,
        envelope=canonicalize_json,
    )


def test_dry_run_request_volume(spark, tables):
    expected = []
    for key, changes in group_rows(
        (change for change in tables.changes if change["file"]), "connector"
    ):
        documents = [
            change["after_doc"] for change in changes if change["after_doc"] is not None
        ]
        expected.append(
            {
                **key,
                "envelopes": len(changes),
                "calls": len(documents),
                "distinct_documents": len(set(documents)),
                "request_bytes": sum(map(size, documents)),
                "largest_bytes": max(map(size, documents), default=None),
            }
        )
    assert_same_rows(envelopes.dry_run_request_volume(spark, tables.folder), expected)


def test_stage_audit(spark, tables):
    stage_rows = [{**row, "stage": "before"} for row in tables.changes]
    stage_rows += [{**masked(row), "stage": "after"} for row in tables.changes]
    expected = [
        {
            **key,
            "envelopes": len(rows),
            "documents": sum(row["after_doc"] is not None for row in rows),
            "document_bytes": sum(size(row["after_doc"]) or 0 for row in rows),
        }
        for key, rows in group_rows(stage_rows, "stage", "connector")
    ]
    assert_same_rows(streams.stage_audit(spark, tables.folder), expected)


def test_file_quality_report(spark, tables):
    lines_by_file = {
        key["file_id"]: rows for key, rows in group_rows(tables.lines, "file_id")
    }
    expected = []
    for file in tables["landing_files"]:
        lines = lines_by_file.get(file["file_id"], [])
        invalid_line_numbers = [
            row["line_no"] for row in lines if row["verdict"].reason
        ]
        report = {
            "lines": len(lines),
            "invalid_lines": len(invalid_line_numbers),
            "blank_lines": sum(not row["line"].strip(" \t") for row in lines),
            "first_invalid_line_no": min(invalid_line_numbers, default=None),
            "invalid_share": len(invalid_line_numbers) / len(lines) if lines else None,
        }
        if is_visible(file["file_path"]):
            expected.append({**file, **report})
    assert_same_rows(envelopes.file_quality_report(spark, tables.folder), expected)


def test_unknown_key_counts(spark, tables):
    occurrences = [
        {**row, "object_kind": kind, "key_name": key}
        for row in tables.lines
        for kind, key in row["verdict"].unknown_keys
    ]
    expected = [
        {
            **key,
            "lines": len(rows),
            "first_line_id": min(row["line_id"] for row in rows),
        }
        for key, rows in group_rows(occurrences, "object_kind", "key_name")
    ]
    assert_same_rows(envelopes.unknown_key_census(spark, tables.folder), expected)


def test_recovers_lines_rejected_only_for_unknown_keys(spark, tables):
    expected = [
        {
            **row,
            "line": to_compact_json(verdict.decoded),
            "dropped_keys": sorted(map(".".join, verdict.unknown_keys)),
        }
        for row in tables.lines
        if (verdict := row["verdict"]).unknown_keys
        and dataclasses.replace(verdict, unknown_keys=set()).reason is None
    ]
    assert_same_rows(
        envelopes.salvage_refused_lines(spark, tables.folder),
        expected,
        line=canonicalize_json,
    )


def changes_with_descriptors(tables):
    return [
        (change, change["descriptor"])
        for change in tables.changes
        if change["descriptor"]
    ]


def test_decode_descriptors(spark, tables):
    expected = []
    for change, descriptor in changes_with_descriptors(tables):
        all_fields = list(walk_fields(descriptor))
        top_fields = descriptor["fields"]
        expected.append(
            {
                "line_id": change["line_id"],
                **{
                    f"schema_{key}": descriptor[key]
                    for key in ("name", "type", "optional")
                },
                "top_fields": (
                    None
                    if top_fields is None
                    else [field["field"] for field in top_fields]
                ),
                "field_count": len(all_fields),
                "required_count": len(
                    [1 for _, _, field in all_fields if not field["optional"]]
                ),
                "versioned_count": len(
                    [1 for _, _, field in all_fields if field["version"]]
                ),
                "max_depth": max([0, *(depth for _, depth, _ in all_fields)]),
            }
        )
    assert_same_rows(envelopes.decode_descriptors(spark, tables.folder), expected)


def test_descriptor_field_catalog(spark, tables):
    catalog_df = envelopes.descriptor_field_catalog(spark, tables.folder)
    declarations = (
        {
            "line_id": change["line_id"],
            "schema_name": descriptor["name"],
            "path": path,
            "depth": depth,
            "field_type": field["type"],
            "logical_name": field["name"],
            "is_optional": field["optional"],
            "field_version": field["version"],
            "default_value": field["default"],
            "allowed": (field["parameters"] or {}).get("allowed"),
            "item_type": (field["items"] or {}).get("type"),
        }
        for change, descriptor in changes_with_descriptors(tables)
        for path, depth, field in walk_fields(descriptor)
    )
    groups = group_rows(declarations, *catalog_df.drop("lines").columns)
    assert_same_rows(
        catalog_df,
        [
            {**key, "lines": len({row["line_id"] for row in rows})}
            for key, rows in groups
        ],
    )


def test_descriptor_drift(spark, tables):
    schema_usages = [
        {
            **change,
            "schema_name": descriptor["name"],
            "layout": frozenset(
                (path, field["type"], field["optional"])
                for path, _, field in walk_fields(descriptor)
            ),
        }
        for change, descriptor in changes_with_descriptors(tables)
        if descriptor["name"] is not None and change["source_ts_ms"]
    ]
    layouts = [
        {
            **key,
            "first_ms": min(row["source_ts_ms"] for row in rows),
            "last_ms": max(row["source_ts_ms"] for row in rows),
            "line_id": min(row["line_id"] for row in rows),
            "lines": len(rows),
        }
        for key, rows in group_rows(schema_usages, "schema_name", "layout")
    ]
    for _, history in group_rows(layouts, "schema_name"):
        previous = None
        for layout_no, row in enumerate(
            sorted(history, key=lambda row: (row["first_ms"], row["line_id"])), start=1
        ):
            current = {
                path: {entry for entry in row["layout"] if entry[0] == path}
                for path, _, _ in row["layout"]
            }
            previous = current if previous is None else previous
            row.update(
                layout_no=layout_no,
                added=sorted(current.keys() - previous.keys()),
                removed=sorted(previous.keys() - current.keys()),
                altered=sorted(
                    path
                    for path in current.keys() & previous.keys()
                    if current[path] != previous[path]
                ),
            )
            previous = current
    assert_same_rows(envelopes.descriptor_drift(spark, tables.folder), layouts)


def test_descriptor_conformance(spark, tables):
    def find_violations(values, fields, prefix):
        if fields is None:
            return
        for key, value in values.items():
            if value is not None and all(field["field"] != key for field in fields):
                yield prefix + key, "undeclared"
        for field in (field for field in fields if field["field"] is not None):
            value = values.get(field["field"])
            allowed = (field["parameters"] or {}).get("allowed")
            if value is None and not field["optional"]:
                yield prefix + field["field"], "missing_required"
            if (
                isinstance(value, str)
                and allowed is not None
                and value not in allowed.split(",")
            ):
                yield prefix + field["field"], "not_allowed"

    expected = []
    for change, descriptor in changes_with_descriptors(tables):
        payload = change["verdict"].written["payload"]
        violations = set(find_violations(payload, descriptor["fields"], ""))
        for source in [
            field for field in descriptor["fields"] or [] if field["field"] == "source"
        ][:1]:
            violations |= set(
                find_violations(payload["source"], source["fields"], "source.")
            )
        expected += [
            {"line_id": change["line_id"], "path": path, "problem": problem}
            for path, problem in violations
        ]
    assert_same_rows(envelopes.descriptor_conformance(spark, tables.folder), expected)
