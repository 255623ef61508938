"""Summaries, drift detection and conformance checks for a feed's schema descriptors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions import descriptors
from cloakfeed.functions.columns import array_or_empty
from cloakfeed.functions.envelope_format import OBJECT_FIELDS
from cloakfeed.functions.screening import validate_rows
from cloakfeed.operators.envelopes import tagged_string_value, parse_tagged_values
from cloakfeed.operators.skew import (
    adjacent_value,
    running_sum,
    slice_by_range,
    with_ordered,
)


def summarize_descriptors(envelopes: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` and a field tree summary for each envelope that has a descriptor."""
    with_schema = envelopes.filter(F.col("schema").isNotNull())
    return with_schema.select(
        *keep_columns, descriptors.summary(F.col("schema")).alias("summary")
    ).select(*keep_columns, "summary.*")


def field_catalog(envelopes: DataFrame) -> DataFrame:
    """List every distinct field declaration at any depth, with the number of ``lines`` that contain it."""
    schema_counts = (
        envelopes.filter(F.col("schema").isNotNull()).groupBy("schema").count()
    )
    fields = schema_counts.select(
        "count", descriptors.extract_field_tree(F.col("schema")).alias("tree")
    ).select("tree.schema_name", F.inline(F.array_distinct("tree.fields")), "count")
    return fields.groupBy(*fields.drop("count").columns).agg(
        F.sum("count").alias("lines")
    )


def detect_schema_drift(envelopes: DataFrame) -> DataFrame:
    """List each schema name's layouts in first-seen order, with the paths added, removed and altered.

    A layout is the set of path, type and optionality of all fields; a layout that recurs gets no new row.
    Envelopes without a source timestamp cannot be ordered and are excluded. The lowest ``line_id`` breaks ties.
    """
    source_ts_ms = F.nullif("payload.source.ts_ms", F.lit(0))
    usage_aggs = (
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.min("line_id").alias("line_id"),
        F.sum("lines").alias("lines"),
    )
    # Count envelopes without a timestamp as zero, because filtering them out would parse every payload twice.
    occurrences = envelopes.select(
        "schema",
        "line_id",
        source_ts_ms.alias("first_ms"),
        source_ts_ms.alias("last_ms"),
    )
    has_timestamp = F.col("first_ms").isNotNull()
    by_descriptor = (
        occurrences.withColumns(
            {
                "line_id": F.when(has_timestamp, F.col("line_id")),
                "lines": has_timestamp.cast("int"),
            }
        )
        .groupBy("schema")
        .agg(*usage_aggs)
        .filter(F.col("lines") > 0)
    )
    field_signatures = F.arrays_zip(
        "tree.fields.path", "tree.fields.field_type", "tree.fields.is_optional"
    )
    layouts = (
        by_descriptor.withColumn(
            "tree", descriptors.extract_field_tree(F.col("schema"))
        )
        .filter(F.col("tree.schema_name").isNotNull())
        .withColumns(
            {
                "schema_name": F.col("tree.schema_name"),
                "layout": F.sort_array(F.array_distinct(field_signatures)),
            }
        )
        .groupBy("schema_name", "layout")
        .agg(*usage_aggs)
    )

    sort_keys = ["first_ms", "line_id"]
    current = F.col("layout")
    previous = F.coalesce("previous", current)
    versions = with_ordered(
        slice_by_range(layouts, ["schema_name"], sort_keys),
        sort_keys,
        layout_no=running_sum(F.lit(1)),
        previous=adjacent_value(current, sort_keys, -1),
    )
    changed_fields = F.concat(
        F.array_except(current, previous), F.array_except(previous, current)
    )
    return versions.select(
        "schema_name",
        F.col("layout_no").cast("int"),
        "first_ms",
        "last_ms",
        "lines",
        F.sort_array(F.array_except(current.path, previous.path)).alias("added"),
        F.sort_array(F.array_except(previous.path, current.path)).alias("removed"),
        F.sort_array(
            F.array_intersect(
                changed_fields.path, F.array_intersect(current.path, previous.path)
            )
        ).alias("altered"),
    )


def find_conformance_problems(lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Find where a valid line's raw payload or source violates the descriptor on that line.

    Returns ``keep_columns``, ``path`` and ``problem``: ``missing_required``, ``undeclared`` or ``not_allowed``.
    """
    tagged_payload = F.col("written")
    validated = (
        lines.select(
            *keep_columns,
            validate_rows(lines, "rules", "written_payload").alias("found")
        )
        .filter(F.col("found.rules").isNotNull())
        .select(
            *keep_columns,
            "found.rules",
            parse_tagged_values(F.col("found.written_payload")).alias("written")
        )
    )
    problems = F.concat(
        _find_object_problems("payload", "", tagged_payload),
        _find_object_problems("source", "source.", tagged_payload.source),
    )
    return validated.select(*keep_columns, F.inline(F.array_distinct(problems)))


def _find_object_problems(kind: str, prefix: str, tagged_values: Column) -> Column:
    """Check one object against its rules. Takes ``parse_tagged_values`` output, as only strings can violate an enum."""
    rules = F.col("rules")[kind]
    present_keys = F.array_compact(
        F.array(
            *(
                F.when(tagged_values[key].isNotNull(), key)
                for key in OBJECT_FIELDS[kind]
            )
        )
    )

    def violates_enum(enum_rule: Column) -> Column:
        value = F.coalesce(
            *(
                F.when(enum_rule.key == key, tagged_values[key])
                for key in OBJECT_FIELDS[kind]
                if key != "source"
            )
        )
        return ~F.array_contains(
            F.split(enum_rule.allowed, ","), tagged_string_value(value)
        )

    def build_problems(keys: Column, problem: str) -> Column:
        return F.transform(
            keys,
            lambda key: F.struct(
                F.concat(F.lit(prefix), key).alias("path"),
                F.lit(problem).alias("problem"),
            ),
        )

    return array_or_empty(
        F.concat(
            build_problems(
                F.array_except(rules.required, present_keys), "missing_required"
            ),
            build_problems(F.array_except(present_keys, rules.declared), "undeclared"),
            build_problems(F.filter(rules.choices, violates_enum).key, "not_allowed"),
        )
    )
