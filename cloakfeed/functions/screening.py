"""Validation of raw CDC lines beyond what ``from_json`` can check.

Spark has no recursive type for schema descriptors, silently drops unknown keys and reformats numbers.
Lines are therefore validated in an Arrow UDF before decoding. Vectorized kernels split off payloads that
match ``plain_payload_pattern``. The remaining prefixes have low cardinality, so Python only validates
each distinct descriptor in a batch and the few lines that do not match.
"""

import json
import marshal
import re
import sys
from collections.abc import Iterator, Sequence
from decimal import Decimal, InvalidOperation
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cloakfeed.functions.descriptors import RULES_TYPE, extract_rules
from cloakfeed.functions.envelope_format import (
    DEFAULTS,
    OBJECT_FIELDS,
    SNAPSHOT_MARKERS,
    plain_payload_pattern,
)
from cloakfeed.functions.exact_json import (
    unlimited_recursion,
    to_compact_json,
    escape_lone_surrogates,
    parse_json_value,
)
from cloakfeed.session import limit_arrow_batches

FINDING_TYPES = {
    "reason": pa.string(),
    "payload": pa.string(),
    "written_payload": pa.string(),
    "descriptor": pa.string(),
    "rules": RULES_TYPE,
    "fills_line": pa.bool_(),
    "unknown_keys": pa.list_(
        pa.struct({"object_kind": pa.string(), "key_name": pa.string()})
    ),
}

_PAYLOAD_KEY = b',"payload":'
_MINIMAL_PAYLOAD = b'{"source":{}}}'
_PLAIN_SUFFIX_PATTERN = _PAYLOAD_KEY.decode() + plain_payload_pattern() + r"\}\z"
_DESCRIPTOR_EXTRACTORS = {"descriptor": to_compact_json, "rules": extract_rules}
_BAD_TYPE = ("", "")
_MAX_REMEMBERED_BYTES = 16 << 20


def validate_line(
    line: Column, *result_fields: str, drop_unknown_keys: bool = False
) -> Column:
    """Validate each line and return a struct with the requested ``result_fields``.

    ``reason``
        Null for a valid line, otherwise the first of ``malformed``, ``unknown_field``, ``bad_type`` and
        ``missing_field`` that applies.
    ``payload``
        The payload of a valid line, normalized so that ``from_json`` parses it losslessly.
    ``written_payload``
        The payload of a valid line with the producer's original keys and JSON types. The contents of
        free-form values may be omitted, as they can exceed the ``from_json`` nesting limit.
    ``descriptor``
        The canonical JSON of a valid line's descriptor, with every key at every depth.
    ``rules``
        The descriptor's validation rules for the payload and its source.
    ``fills_line``
        Whether a valid line has no trailing content after the envelope.
    ``unknown_keys``
        The distinct keys not defined by the format, each with the kind of its parent object.
        They make a line invalid unless ``drop_unknown_keys`` is set.
    """

    def validate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(LineValidator(result_fields, drop_unknown_keys), batches)

    result_type = from_arrow_type(
        pa.struct({name: FINDING_TYPES[name] for name in result_fields})
    )
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return F.arrow_udf(validate_batches, result_type).asNondeterministic()(line)


def validate_rows(
    lines: DataFrame, *result_fields: str, drop_unknown_keys: bool = False
) -> Column:
    """Apply ``validate_line`` to the ``line`` column of ``lines`` and limit the session's Arrow batch size."""
    limit_arrow_batches(lines.sparkSession)
    return validate_line(
        F.col("line"), *result_fields, drop_unknown_keys=drop_unknown_keys
    )


class LineValidator:
    """Validates Arrow arrays of lines, caching the results for each descriptor."""

    def __init__(self, result_fields: Sequence[str], drop_unknown_keys: bool = False):
        self._findings = result_fields
        self._drop_unknown_keys = drop_unknown_keys
        self._descriptors: dict[bytes, tuple[dict[str, Any], set]] = {}
        self._remembered_bytes = 0

    def __call__(self, lines: pa.Array) -> pa.StructArray:
        lines = lines.cast(pa.binary()).fill_null(b"")
        is_plain = pc.match_substring_regex(lines, _PLAIN_SUFFIX_PATTERN)
        parts = pc.split_pattern(
            lines.filter(is_plain), _PAYLOAD_KEY, max_splits=1, reverse=True
        )
        prefixes = pc.list_element(parts, 0).dictionary_encode()
        payloads = pc.binary_slice(pc.list_element(parts, 1), 0, -1).view(pa.string())

        with unlimited_recursion():
            # Plain payloads are valid, so substituting a minimal one does not change the line's validity.
            prefix_results = [
                self._examine(prefix + _PAYLOAD_KEY + _MINIMAL_PAYLOAD)
                for prefix in prefixes.dictionary.to_pylist()
            ]
            fallback_results = [
                self._examine(line)
                for line in lines.filter(pc.invert(is_plain)).to_pylist()
            ]
        # Results are concatenated with the fallback lines first; these indices restore the input order.
        input_order = pc.sort_indices(pc.sort_indices(is_plain))

        columns = []
        for name in self._findings:
            fallback_values = pa.array(
                [result.get(name) for result in fallback_results], FINDING_TYPES[name]
            )
            plain_values = pa.array(
                [result.get(name) for result in prefix_results], FINDING_TYPES[name]
            ).take(prefixes.indices)
            if name in ("payload", "written_payload"):
                # Use the extracted payload unless another envelope precedes it on the same line.
                is_single_envelope = pa.array(
                    [result.get("fills_line", False) for result in prefix_results],
                    pa.bool_(),
                )
                plain_values = pc.if_else(
                    is_single_envelope.take(prefixes.indices), payloads, plain_values
                )
            columns.append(
                pa.concat_arrays([fallback_values, plain_values]).take(input_order)
            )
        return pa.StructArray.from_arrays(columns, self._findings)

    def _examine(self, line: bytes) -> dict[str, Any]:
        text = line.decode(errors="replace").lstrip(" \t\r\n")
        try:
            envelope, end = parse_json_value(text)
        except ValueError:
            return {"reason": "malformed"}
        return (
            self._findings_of(envelope, end == len(text))
            if type(envelope) is dict
            else {"reason": "malformed"}
        )

    def _findings_of(self, envelope: dict, fills_line: bool) -> dict[str, Any]:
        descriptor_results, errors = self._descriptor(envelope.pop("schema", None))
        errors = set(errors)
        payload = _coerce_value("envelope", envelope, errors)["payload"]
        unknown_keys = [
            (kind, escape_lone_surrogates(key))
            for kind, key in sorted(errors - {_BAD_TYPE})
        ]
        result: dict[str, Any] = {"unknown_keys": unknown_keys}
        if unknown_keys and not self._drop_unknown_keys:
            return result | {"reason": "unknown_field"}
        if _BAD_TYPE in errors:
            return result | {"reason": "bad_type"}
        if payload is None or payload["source"] is None:
            return result | {"reason": "missing_field"}
        result |= {
            **descriptor_results,
            "payload": json.dumps(payload),
            "fills_line": fills_line,
        }
        if "written_payload" in self._findings:
            raw_payload = envelope["payload"]
            free_form_keys = (
                key
                for key in ("updateDescription", "transaction")
                if type(raw_payload.get(key)) in (dict, list)
            )
            result["written_payload"] = to_compact_json(
                raw_payload | {key: type(raw_payload[key])() for key in free_form_keys}
            )
        return result

    def _descriptor(self, value: Any) -> tuple[dict[str, Any], set]:
        try:
            cache_key = marshal.dumps(value, 2)
        except ValueError:
            # Too deeply nested for marshal, so fall back to slower JSON serialization.
            cache_key = to_compact_json(value).encode()
        if cache_key not in self._descriptors:
            if self._remembered_bytes > _MAX_REMEMBERED_BYTES:
                self._descriptors, self._remembered_bytes = {}, 0
            errors: set = set()
            descriptor = _coerce_value("descriptor", value, errors)
            requested_fields = (
                ()
                if descriptor is None or _BAD_TYPE in errors
                else _DESCRIPTOR_EXTRACTORS.keys() & self._findings
            )
            self._descriptors[cache_key] = {
                name: _DESCRIPTOR_EXTRACTORS[name](descriptor)
                for name in requested_fields
            }, errors
            # Cached results include every key explicitly, so they can be much larger than the input descriptor.
            self._remembered_bytes += _deep_sizeof(
                (cache_key, self._descriptors[cache_key])
            )
        return self._descriptors[cache_key]


def _deep_sizeof(value: Any) -> int:
    """Return the memory size of ``value`` in bytes, including nested values."""
    if isinstance(value, dict | tuple | list | set):
        return sys.getsizeof(value) + sum(
            map(_deep_sizeof, value.values() if isinstance(value, dict) else value)
        )
    return sys.getsizeof(value)


def _coerce_value(kind: str, value: Any, errors: set) -> Any:
    """Coerce ``value`` to ``kind``, adding unknown keys and type mismatches to ``errors``."""
    match kind, value:
        case _, None:
            return DEFAULTS.get(kind)
        case ("text" | "transaction", str()) | ("flag" | "snapshot", bool()):
            return value
        case _, dict() if kind in OBJECT_FIELDS:
            field_kinds = OBJECT_FIELDS[kind]
            errors.update((kind, key) for key in value.keys() - field_kinds.keys())
            return {
                key: (
                    _coerce_value(field_kind, value[key], errors)
                    if key in value
                    else DEFAULTS.get(field_kind)
                )
                for key, field_kind in field_kinds.items()
            }
        case "fields", list():
            return [
                _coerce_value("field", field, errors)
                for field in value
                if field is not None
            ]
        case (
            ("json", _)
            | ("transaction", dict())
            | ("text" | "transaction", bytes() | bool())
        ):
            return to_compact_json(value)
        case "flag" | "snapshot", "true" | "false":
            return value == "true"
        case "snapshot", str() if value in SNAPSHOT_MARKERS:
            return value
        case "int" | "long", bytes() | str() if (
            integer := _coerce_integer(kind, value)
        ) is not None:
            return integer
    errors.add(_BAD_TYPE)
    return None


def _coerce_integer(kind: str, value: bytes | str) -> int | None:
    if isinstance(value, str) and not re.fullmatch("-?[0-9]+", value):
        return None
    try:
        number = Decimal(value if isinstance(value, str) else value.decode())
    except InvalidOperation:
        return None
    limit = 2**31 if kind == "int" else 2**63
    return int(number) if -limit - 1 < number < limit else None
