"""Validate, decode and encode change envelopes. All operators support batch and streaming DataFrames.

A decoded envelope is two columns: the struct ``payload``, and ``schema``, which holds the descriptor
as canonical JSON because Spark has no recursive types. ``payload.updateDescription`` is also a JSON string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions.columns import explode_non_null
from cloakfeed.functions.documents import NO_JSON_LIMITS, json_type
from cloakfeed.functions.envelope_format import (
    DEFAULTS,
    OBJECT_FIELDS,
    SNAPSHOT_MARKERS,
    spark_type,
)
from cloakfeed.functions.screening import validate_rows

# Maps each flattened column name to its field path in the payload.
FLAT_NAMES = {
    "op": "op",
    "after_doc": "after",
    "patch_doc": "patch",
    "filter_doc": "filter",
    "update_description": "updateDescription",
    "ts_ms": "ts_ms",
    "txn": "transaction",
    "connector": "source.connector",
    "connector_version": "source.version",
    "origin": "source.name",
    "rs": "source.rs",
    "db": "source.db",
    "coll": "source.collection",
    "source_ts_ms": "source.ts_ms",
    "ord": "source.ord",
    "is_snapshot": "source.snapshot",
    "h": "source.h",
    "tord": "source.tord",
    "stxnid": "source.stxnid",
    "lsid": "source.lsid",
    "txn_number": "source.txnNumber",
    "seq": "source.sequence",
}

# Columns that identify a change's position in the source database's log.
POSITION_COLUMNS = ("rs", "source_ts_ms", "ord")

_STRICT_READ_OPTIONS = {"mode": "FAILFAST", **NO_JSON_LIMITS}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def flat(*names: str) -> list[Column]:
    """Return ``payload`` fields aliased to their flattened column names."""
    return [F.col(f"payload.{FLAT_NAMES[name]}").alias(name) for name in names]


def validate(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the validation error, or null if ``line`` is a valid envelope."""
    return lines.withColumn("reason", validate_rows(lines, "reason").reason)


def fail_on_invalid(validated: DataFrame, origin: Column) -> DataFrame:
    """Pass rows through, but fail on any row with a non-null ``reason``, reporting its ``origin``."""
    message = F.format_string("invalid line in %s: %s", origin, "reason")
    return validated.filter(F.assert_true(F.col("reason").isNull(), message).isNull())


def find_strict_rejections(lines: DataFrame) -> DataFrame:
    """Return the lines that a strict consumer would reject, with the ``reason``.

    A strict consumer requires a valid line with a boolean snapshot, a string transaction and a document.
    """
    validated = lines.withColumn("found", validate_rows(lines, "written_payload"))
    raw_payload = F.col("found.written_payload")
    tagged_payload = F.col("written")
    reason = (
        F.when(tagged_payload.isNull(), "invalid")
        .when(
            tagged_string_value(tagged_payload.source.snapshot).isin(*SNAPSHOT_MARKERS),
            "snapshot_word",
        )
        .when(json_type(tagged_payload.transaction) == "object", "transaction_object")
        .when(tagged_payload.after.isNull(), "null_after")
    )
    return validated.withColumn("written", parse_tagged_values(raw_payload)).select(
        *lines.columns, explode_non_null(reason).alias("reason")
    )


def parse_raw_values(raw_payload: Column) -> Column:
    """Parse a payload's values as strings, without defaults. JSON types are lost; see ``parse_tagged_values``."""
    return F.from_json(
        raw_payload, spark_type("payload", as_text=True), _STRICT_READ_OPTIONS
    )


def parse_tagged_values(raw_payload: Column) -> Column:
    """Like ``parse_raw_values``, but strings keep their opening quote so ``json_type`` can detect each value's type."""
    # The JSON is compact and quotes inside strings are escaped, so this pattern only matches after a key.
    return parse_raw_values(F.regexp_replace(raw_payload, r'":"(?<=\w":")', r'$0\\"'))


def tagged_string_value(value: Column) -> Column:
    """Return the content of a string value from ``parse_tagged_values``, or null for other JSON types."""
    return F.when(value.startswith('"'), F.substr(value, F.lit(2)))


def decode_all(lines: DataFrame, descriptors: bool = True) -> DataFrame:
    """Add ``reason`` and the decoded envelope, which is null for invalid lines.

    Descriptors are always validated; ``descriptors=False`` only omits the ``schema`` column, which is
    most of a row's size.
    """
    validation = validate_rows(
        lines, "reason", "payload", *(["descriptor"] if descriptors else [])
    )
    validated = lines.withColumn("found", validation).select(
        *lines.columns,
        "found.reason",
        *([F.col("found.descriptor").alias("schema")] if descriptors else []),
        "found.payload",
    )
    return parse_payloads(validated)


def decode(lines: DataFrame, descriptors: bool = True) -> DataFrame:
    """Return the valid lines, with ``line`` replaced by the decoded envelope."""
    return (
        decode_all(lines, descriptors)
        .filter(F.col("reason").isNull())
        .drop("line", "reason")
    )


def salvage(lines: DataFrame) -> DataFrame:
    """Return the lines whose only error is unknown keys, with ``line`` rewritten without those ``dropped_keys``.

    One new key from an upgraded connector sends all of its changes to quarantine. This repairs them for
    re-ingestion. The unknown values are dropped because they would otherwise go unmasked.
    """
    validation = validate_rows(
        lines, "unknown_keys", "payload", "descriptor", drop_unknown_keys=True
    )
    validated = lines.select("*", validation.alias("found")).select(
        *lines.columns, "found.*"
    )
    recoverable = parse_payloads(
        validated.filter(F.col("payload").isNotNull() & (F.size("unknown_keys") > 0))
    )
    dropped_keys = F.transform(
        "unknown_keys", lambda key: F.concat_ws(".", key.object_kind, key.key_name)
    )
    rewritten = recoverable.withColumn(
        "line", encode(F.col("payload"), F.col("descriptor"))
    )
    return rewritten.select(*lines.columns, dropped_keys.alias("dropped_keys"))


def parse_payloads(validated: DataFrame) -> DataFrame:
    """Parse the validated JSON in ``payload`` into a struct, applying the format's defaults."""
    parsed = validated.withColumn(
        "payload", F.from_json("payload", spark_type("payload"), _STRICT_READ_OPTIONS)
    )
    return parsed.withColumn(
        "payload",
        F.when(
            F.col("payload").isNotNull(), F.expr(_typed_field_sql("payload", "payload"))
        ),
    )


def _typed_field_sql(kind: str, path: str) -> str:
    if kind in OBJECT_FIELDS:
        field_exprs = (
            f"'{key}', {_typed_field_sql(field_kind, f'{path}.`{key}`')}"
            for key, field_kind in OBJECT_FIELDS[kind].items()
        )
        return f"named_struct({', '.join(field_exprs)})"
    if kind in DEFAULTS:
        return f"coalesce({path}, {DEFAULTS[kind]})"
    return f"{path} <> 'false'" if kind == "snapshot" else path


def replace_document(envelopes: DataFrame, document: Column) -> DataFrame:
    """Replace ``payload.after`` with ``document``, leaving all other fields unchanged."""
    return envelopes.withColumn(
        "payload", F.col("payload").withField("after", document)
    )


def encode(payload: Column, descriptor: Column | None = None) -> Column:
    """Serialize an envelope as one line of compact JSON, with keys in canonical order and explicit nulls."""
    return wrap_in_envelope(encode_payload(payload), descriptor)


def wrap_in_envelope(
    encoded_payload: Column, descriptor: Column | None = None
) -> Column:
    """Wrap the output of ``encode_payload`` in an envelope. The descriptor is already JSON, so it is inserted verbatim."""
    schema = (
        F.lit("null") if descriptor is None else F.coalesce(descriptor, F.lit("null"))
    )
    return F.concat(
        F.lit('{"schema":'), schema, F.lit(',"payload":'), encoded_payload, F.lit("}")
    )


def encode_payload(payload: Column) -> Column:
    """Serialize only the payload, in the format used by ``encode``."""
    keys = list(OBJECT_FIELDS["payload"])
    split_index = keys.index("updateDescription")

    def encode_fields(names: list[str]) -> Column:
        json_object = F.to_json(
            F.struct(*(payload[name].alias(name) for name in names)),
            _KEEP_NULLS_OPTIONS,
        )
        return F.btrim(json_object, F.lit("{}"))

    # The update description is already JSON, so it is inserted verbatim.
    return F.concat(
        F.lit("{"),
        encode_fields(keys[:split_index]),
        F.lit(',"updateDescription":'),
        F.coalesce(payload["updateDescription"], F.lit("null")),
        F.lit(","),
        encode_fields(keys[split_index + 1 :]),
        F.lit("}"),
    )


def event_payload() -> Column:
    """Build the ``payload`` struct from a row of the typed change feed."""
    update_description = F.col("update_description").cast(
        "struct<removedFields:array<string>,updatedFields:string,truncatedArrays:array<struct<field:string,size:int>>>"
    )
    snapshot_flag = F.col("snapshot_flag")
    converted = {
        "update_description": F.to_json(update_description, _KEEP_NULLS_OPTIONS),
        "txn": F.to_json("txn", _KEEP_NULLS_OPTIONS),
        "ts_ms": F.coalesce("ts_ms", F.lit(DEFAULTS["long"])),
        "is_snapshot": F.when(snapshot_flag.isin("true", *SNAPSHOT_MARKERS), True).when(
            snapshot_flag == "false", False
        ),
        **{name: F.col(name).cast("string") for name in ("h", "tord", "txn_number")},
    }
    values = {
        path: converted.get(name, F.col(name)) for name, path in FLAT_NAMES.items()
    }
    values["source"] = F.struct(
        *(values[f"source.{key}"].alias(key) for key in OBJECT_FIELDS["source"])
    )
    return F.struct(*(values[key].alias(key) for key in OBJECT_FIELDS["payload"]))
