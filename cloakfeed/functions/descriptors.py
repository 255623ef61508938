"""Extract typed metadata from the recursive schema descriptor in the ``schema`` column of decoded envelopes.

Descriptors have low cardinality, so each Arrow batch is dictionary-encoded. Results are computed once
per distinct descriptor and then mapped back to the rows.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cloakfeed.functions.exact_json import parse_json_value

_FIELD_SCHEMA = """struct<
    path: string, depth: int, field_type: string, logical_name: string, is_optional: boolean,
    field_version: int, default_value: string, allowed: string, item_type: string>"""
_SUMMARY_SCHEMA = """struct<
    schema_name: string, schema_type: string, schema_optional: boolean, top_fields: array<string>,
    field_count: int, required_count: int, versioned_count: int, max_depth: int>"""
_OBJECT_RULES_TYPE = pa.struct(
    {
        "declared": pa.list_(pa.string()),
        "required": pa.list_(pa.string()),
        "choices": pa.list_(pa.struct({"key": pa.string(), "allowed": pa.string()})),
    }
)
RULES_TYPE = pa.struct({"payload": _OBJECT_RULES_TYPE, "source": _OBJECT_RULES_TYPE})


def extract_field_tree(descriptor: Column) -> Column:
    """Return ``schema_name`` and the recursively flattened ``fields``, with paths such as ``a.rows[].qty``."""

    def flatten_fields(root: dict) -> tuple:
        return root["name"], [
            (
                path,
                depth,
                *(
                    field[key]
                    for key in ("type", "name", "optional", "version", "default")
                ),
                field["parameters"] and field["parameters"]["allowed"],
                field["items"] and field["items"]["type"],
            )
            for path, depth, field in _walk_fields(root)
        ]

    return _apply_descriptor_udf(
        flatten_fields,
        f"struct<schema_name: string, fields: array<{_FIELD_SCHEMA}>>",
        descriptor,
    )


def summary(descriptor: Column) -> Column:
    """Return the descriptor's attributes, top-level field names, and statistics across all nested fields."""

    def summarize(root: dict) -> tuple:
        all_fields = list(_walk_fields(root))
        return (
            root["name"],
            root["type"],
            root["optional"],
            root["fields"] and [field["field"] for field in root["fields"]],
            len(all_fields),
            sum(not field["optional"] for _, _, field in all_fields),
            sum(field["version"] != 0 for _, _, field in all_fields),
            max((depth for _, depth, _ in all_fields), default=0),
        )

    return _apply_descriptor_udf(summarize, _SUMMARY_SCHEMA, descriptor)


def extract_rules(root: dict) -> tuple:
    """Return ``payload`` and ``source`` validation rules as ``RULES_TYPE``. Each is null if it has no field list."""

    def build_rules(fields: list[dict] | None) -> tuple | None:
        if fields is None:
            return None
        named_fields = [field for field in fields if field["field"] is not None]
        return (
            [field["field"] for field in named_fields],
            [field["field"] for field in named_fields if not field["optional"]],
            [
                (field["field"], field["parameters"]["allowed"])
                for field in named_fields
                if field["parameters"]
            ],
        )

    source_fields = next(
        (
            field["fields"]
            for field in root["fields"] or ()
            if field["field"] == "source"
        ),
        None,
    )
    return build_rules(root["fields"]), build_rules(source_fields)


def _walk_fields(root: dict) -> Iterator[tuple[str, int, dict]]:
    def get_children(
        parent: dict | None, prefix: str, depth: int
    ) -> list[tuple[str, int, dict]]:
        fields = parent and parent["fields"] or ()
        return [
            (prefix + (field["field"] or ""), depth, field)
            for field in reversed(fields)
        ]

    stack = get_children(root, "", 1)
    while stack:
        path, depth, field = stack.pop()
        yield path, depth, field
        stack += get_children(field["items"], f"{path}[].", depth + 1) + get_children(
            field, f"{path}.", depth + 1
        )


def _apply_descriptor_udf(
    extractor: Callable[[dict], Any], result_type: str, descriptor: Column
) -> Column:
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def extract_from_descriptors(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        results = [
            extractor(parse_json_value(text, number=int)[0])
            for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, arrow_type).take(encoded.indices)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return F.arrow_udf(extract_from_descriptors, spark_type).asNondeterministic()(
        descriptor
    )
