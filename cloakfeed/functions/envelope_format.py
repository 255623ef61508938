"""The CDC envelope format: field names, types, and the serialized form that needs no normalization."""

# Field types for each object in the format, in canonical key order.
OBJECT_FIELDS = {
    "envelope": {"schema": "descriptor", "payload": "payload"},
    "payload": {
        "patch": "text",
        "filter": "text",
        "op": "text",
        "updateDescription": "json",
        "after": "text",
        "source": "source",
        "ts_ms": "long",
        "transaction": "transaction",
    },
    "source": {
        "ord": "int",
        "rs": "text",
        "h": "text",
        "txnNumber": "text",
        "stxnid": "text",
        "collection": "text",
        "version": "text",
        "lsid": "text",
        "sequence": "text",
        "connector": "text",
        "name": "text",
        "tord": "text",
        "ts_ms": "long",
        "snapshot": "snapshot",
        "db": "text",
    },
    "descriptor": {
        "name": "text",
        "optional": "flag",
        "type": "text",
        "fields": "fields",
    },
    "field": {
        "field": "text",
        "name": "text",
        "optional": "flag",
        "type": "text",
        "version": "int",
        "fields": "fields",
        "items": "items",
        "default": "text",
        "parameters": "parameters",
    },
    "items": {"optional": "flag", "type": "text", "name": "text", "fields": "fields"},
    "parameters": {"allowed": "text"},
}

# Defaults for missing or null values. All other types default to null.
DEFAULTS = {"int": 0, "long": 0, "flag": False}

# Snapshot values besides true and false. Connectors use them for the end of a snapshot and incremental reads.
SNAPSHOT_MARKERS = ("last", "incremental")

_SPARK_TYPES = {"int": "int", "long": "bigint"}


def spark_type(kind: str, as_text: bool = False) -> str:
    """Return the ``from_json`` DDL type for a validated payload or field. ``as_text`` reads all values as strings."""
    if kind not in OBJECT_FIELDS:
        return "string" if as_text else _SPARK_TYPES.get(kind, "string")
    fields = (
        f"`{key}`:{spark_type(field_kind, as_text)}"
        for key, field_kind in OBJECT_FIELDS[kind].items()
    )
    return f"struct<{','.join(fields)}>"


def plain_payload_pattern() -> str:
    """Build a regex matching valid payloads that ``from_json`` parses losslessly without normalization.

    It covers the output of connectors and this library: compact JSON with integers. A payload that
    does not match may still be valid, and falls back to field-by-field validation.
    """
    string_pattern = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
    long_pattern = "0|-?[1-9][0-9]{0,17}"
    text_pattern = f"{string_pattern}|{long_pattern}|true|false"

    def build_list_pattern(item_pattern: str) -> str:
        return f"(?:(?:{item_pattern})(?:,(?:{item_pattern}))*)?"

    def build_update_pattern(value_pattern: str) -> str:
        key_pattern = "removedFields|updatedFields|truncatedArrays|field|size"
        return (
            r"\{"
            + build_list_pattern(f'"(?:{key_pattern})":(?:null|{value_pattern})')
            + r"\}"
        )

    def build_field_pattern(kind: str) -> str:
        keys_by_kind: dict[str, list[str]] = {}
        for key, field_kind in OBJECT_FIELDS[kind].items():
            if field_kind in patterns_by_kind:
                keys_by_kind.setdefault(field_kind, []).append(key)
        return "|".join(
            f'"(?:{"|".join(names)})":(?:null|{patterns_by_kind[field_kind]})'
            for field_kind, names in keys_by_kind.items()
        )

    patterns_by_kind = {
        "text": text_pattern,
        "int": "0|-?[1-9][0-9]{0,8}",
        "long": long_pattern,
        "snapshot": f'true|false|"(?:true|false|{"|".join(SNAPSHOT_MARKERS)})"',
        "json": build_update_pattern(
            text_pattern
            + r"|\["
            + build_list_pattern(
                f"null|{text_pattern}|{build_update_pattern(text_pattern)}"
            )
            + r"\]"
        ),
        "transaction": rf'{string_pattern}|\{{"id":"[\w:.-]*","total_order":(?:{long_pattern}),"data_collection_order":(?:{long_pattern})\}}',
    }
    source_pattern = r"\{" + build_list_pattern(build_field_pattern("source")) + r"\}"
    return rf'\{{(?:(?:{build_field_pattern("payload")}),)*"source":{source_pattern}(?:,(?:{build_field_pattern("payload")}))*\}}'
