"""Column expressions for JSON documents with an unknown schema. Values are passed losslessly as JSON text.

Most documents use Spark's ``VARIANT`` parser. It rejects very large or deeply nested documents and rounds
high-precision numbers, so the few documents that may be affected fall back to a lossless Arrow UDF.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cloakfeed.functions.columns import bind_once
from cloakfeed.functions.exact_json import (
    to_compact_json,
    escape_lone_surrogates,
    parse_json_document,
)
from cloakfeed.session import set_default_conf

# Options that disable the ``from_json`` parser limits.
NO_JSON_LIMITS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# Well below the variant parser's limits on key length, string length and nesting depth.
_MAX_VARIANT_BYTES = 40_000
_MAX_VARIANT_DEPTH = 900
# Matches a number that may not fit a decimal or a double, or an escaped surrogate.
_VARIANT_UNSAFE_PATTERN = r"(?:^|[:,\[])\s*+-?(?:[\d.]{38}|[\d.]{16,}+[eE]|[\d.]++[eE][+-]?\d{3})|\\u[dD][89a-fA-F]"

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_JSON_TYPE_BY_CLASS = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key instead of rejecting the JSON. Spark only supports this per session."""
    set_default_conf(spark, _ALLOW_DUPLICATE_KEYS_CONF, "true")
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise ValueError(
            f"documents cannot be read in a session that has turned {_ALLOW_DUPLICATE_KEYS_CONF} off"
        )


def exceeds_variant_limits(text: Column) -> Column:
    """Check whether the variant parser might reject this JSON text or alter one of its values."""
    size_bytes = F.octet_length(text)
    may_exceed_depth = (size_bytes > 2 * _MAX_VARIANT_DEPTH) & (
        F.regexp_count(text, F.lit(r"[\[{]")) > _MAX_VARIANT_DEPTH
    )
    return (
        (size_bytes > _MAX_VARIANT_BYTES)
        | may_exceed_depth
        | text.rlike(_VARIANT_UNSAFE_PATTERN)
    )


def parse_variant(text: Column) -> Column:
    """Parse all of ``text`` as a variant, or return null if it is invalid JSON or ``exceeds_variant_limits``.

    Call ``allow_duplicate_keys`` on the DataFrame's session before using this or anything built on it.
    """
    # Spark stops parsing after the first value. To detect trailing content, wrap the text in an array
    # and append a hash sentinel that the input cannot predict.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return bind_once(
        F.when(~exceeds_variant_limits(text), wrapped),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def members(variant: Column) -> Column:
    """Cast a variant to a map of its members, or return null if it is not an object."""
    return variant.try_cast("map<string,variant>")


def parse_object(text: Column, member_key: str | None = None) -> Column:
    """Parse ``text``, or its value at ``member_key``, into a map of key to JSON text. Return null for non-objects."""

    def extract_entries(value: Any) -> list[tuple[str, str]] | None:
        if member_key is not None:
            value = value.get(member_key) if type(value) is dict else None
        if type(value) is not dict:
            return None
        return [
            (escape_lone_surrogates(key), to_compact_json(member))
            for key, member in value.items()
        ]

    parsed = (
        parse_variant(text)
        if member_key is None
        else members(parse_variant(text))[member_key]
    )
    native_result = F.transform_values(
        members(parsed), lambda _, member: F.to_json(member)
    )
    return F.coalesce(
        _apply_exact_json_udf(
            extract_entries,
            pa.map_(pa.string(), pa.string()),
            F.when(exceeds_variant_limits(text), text),
        ),
        native_result,
    )


def parse_array(text: Column) -> Column:
    """Parse ``text`` into an array of JSON-encoded elements. Return null for non-arrays."""

    def extract_elements(value: Any) -> list[str] | None:
        return list(map(to_compact_json, value)) if type(value) is list else None

    native_result = F.transform(
        parse_variant(text).try_cast("array<variant>"),
        lambda element: F.to_json(element),
    )
    return F.coalesce(
        _apply_exact_json_udf(
            extract_elements,
            pa.list_(pa.string()),
            F.when(exceeds_variant_limits(text), text),
        ),
        native_result,
    )


def serialize_object(json_by_key: Column) -> Column:
    """Serialize a map of JSON-encoded values as a JSON object. Inverse of ``parse_object``."""
    pairs = F.transform(
        F.map_entries(json_by_key),
        lambda pair: F.concat_ws(":", serialize_string(pair.key), pair.value),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def serialize_array(json_elements: Column) -> Column:
    """Serialize JSON-encoded elements as a JSON array. Inverse of ``parse_array``."""
    return F.concat(F.lit("["), F.array_join(json_elements, ","), F.lit("]"))


def serialize_string(value: Column) -> Column:
    """Serialize a string as JSON text. Null becomes ``null``."""
    return F.btrim(F.to_json(F.array(value)), F.lit("[]"))


def json_type(value: Column) -> Column:
    """Return a JSON value's type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    return F.when(
        value.isNotNull(),
        F.coalesce(
            F.try_element_at(type_map, F.left(value, F.lit(1))), F.lit("number")
        ),
    )


def string_value(value: Column) -> Column:
    """Decode a JSON-encoded member or element, or return null if it is not a string."""
    parsed_array = F.from_json(
        F.concat(F.lit("["), value, F.lit("]")), "array<string>", NO_JSON_LIMITS
    )
    decoded = F.when(value.contains("\\"), F.get(parsed_array, 0)).otherwise(
        F.btrim(value, F.lit('"'))
    )
    return F.when(value.startswith('"'), decoded)


def shape(text: Column) -> Column:
    """Normalize a JSON object by emptying its strings and zeroing its digits. Return null for other text.

    The resulting shape preserves the document's paths and types. Many documents share a shape, so
    aggregating by shape first leaves few to traverse. Numbers too long for a ``bigint`` and text that
    ``exceeds_variant_limits`` are left unchanged.
    """
    string_body_pattern = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
    without_strings = F.regexp_replace(
        text, rf'("{string_body_pattern}"\s*+:)|("){string_body_pattern}(")', "$1$2$3"
    )
    without_numbers = F.regexp_replace(
        without_strings,
        rf'\G((?:"{string_body_pattern}"|[^"\d]++|\d{{19,}}+)*+)\d++',
        r"$1\0",
    )
    return F.when(members(parse_variant(text)).isNotNull(), without_numbers).when(
        exceeds_variant_limits(text), text
    )


def extract_nested_types(text: Column) -> Column:
    """Return the ``path`` (e.g. ``$.rows[].qty``) and ``json_type`` of every value nested in an object.

    The traversal runs entirely in Python, so pass the output of ``shape`` rather than raw documents.
    """

    def walk(document: Any) -> Iterator[tuple[str, str]]:
        stack = (
            [(f"$.{key}", member) for key, member in document.items()]
            if type(document) is dict
            else []
        )
        while stack:
            path, value = stack.pop()
            yield escape_lone_surrogates(path), _JSON_TYPE_BY_CLASS.get(
                type(value), "null"
            )
            if type(value) is dict:
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif type(value) is list:
                stack += [(f"{path}[]", element) for element in value]

    result_type = pa.list_(pa.struct({"path": pa.string(), "json_type": pa.string()}))
    return _apply_exact_json_udf(
        lambda document: list(walk(document)), result_type, text
    )


def extract_leaf_values(text: Column) -> Column:
    """Flatten an object's non-null leaf values into a map of path to JSON text. Return null for non-objects.

    Dots in keys are escaped to keep paths unique. Like ``extract_nested_types``, this is meant for few rows.
    """

    def walk(document: dict) -> Iterator[tuple[str, str]]:
        stack = [("$", document)]
        while stack:
            parent_path, value = stack.pop()
            for key, member in value.items():
                path = (
                    parent_path
                    + "."
                    + escape_lone_surrogates(key)
                    .replace("\\", "\\\\")
                    .replace(".", "\\.")
                )
                if type(member) is dict and member:
                    stack.append((path, member))
                elif member is not None:
                    yield path, to_compact_json(member)

    result_type = pa.map_(pa.string(), pa.string())
    return _apply_exact_json_udf(
        lambda value: list(walk(value)) if type(value) is dict else None,
        result_type,
        text,
    )


def _apply_exact_json_udf(
    extractor: Callable[[Any], Any], result_type: pa.DataType, text: Column
) -> Column:
    def extract_from_documents(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        results = [
            extractor(parse_json_document(document))
            for document in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, result_type).take(encoded.indices)

    return F.arrow_udf(extract_from_documents, from_arrow_type(result_type))(text)
