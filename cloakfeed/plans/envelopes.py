"""Queries on raw change lines: decoding, validation, file quality and schema descriptors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakfeed.operators import audit, descriptors, envelopes, quality
from cloakfeed.operators.envelopes import FLAT_NAMES, decode, encode, flat
from cloakfeed.session import materialize, new_work_dir
from cloakfeed.sources.tables import read_table


def _read_change_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "change_lines", spread=True)


def decode_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each valid line into a flat, typed change event."""
    return decode(_read_change_lines(spark, sf_dir), descriptors=False).select(
        "line_id", *flat(*FLAT_NAMES)
    )


def validate_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's validation result, and write invalid lines unchanged to a quarantine directory."""
    is_valid = F.col("reason").isNull()
    validated_df = envelopes.validate(_read_change_lines(spark, sf_dir))
    results_df = materialize(
        validated_df.withColumn("line", F.when(~is_valid, F.col("line")))
    )
    results_df.filter(~is_valid).write.parquet(new_work_dir(spark, "quarantine"))
    return results_df.select("line_id", is_valid.alias("is_valid"), "reason")


def validate_envelopes_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines that a consumer using strict parsing would fail on."""
    return envelopes.find_strict_rejections(_read_change_lines(spark, sf_dir)).select(
        "line_id", "file_id", "line_no", "reason"
    )


def encode_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each typed change event as a JSON envelope."""
    events_df = read_table(spark, sf_dir, "change_events")
    return events_df.select(
        "event_id", encode(envelopes.event_payload()).alias("envelope")
    )


def normalize_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid line in canonical form, with the normalized JSON of three fields that vary by producer."""

    def serialize_source_field(field: str) -> Column:
        json_array = F.to_json(F.array(f"payload.source.{field}"))
        return F.substr(json_array, F.lit(2), F.length(json_array) - 2).alias(
            f"{field}_json"
        )

    envelope = encode(F.col("payload"), F.col("schema")).alias("envelope")
    return decode(_read_change_lines(spark, sf_dir)).select(
        "line_id", envelope, *map(serialize_source_field, ("ord", "snapshot", "h"))
    )


def dry_run_request_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the service request volume that the visible files would generate, per connector."""
    files_df = quality.visible_files(read_table(spark, sf_dir, "landing_files"))
    return audit.request_volume(
        decode(_read_change_lines(spark, sf_dir), descriptors=False), files_df
    )


def file_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the invalid lines in each visible file."""
    return quality.file_quality(
        _read_change_lines(spark, sf_dir), read_table(spark, sf_dir, "landing_files")
    )


def unknown_key_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the unknown keys that cause lines to be rejected."""
    return quality.unknown_keys(_read_change_lines(spark, sf_dir))


def salvage_refused_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover lines rejected only for unknown keys by dropping those keys."""
    return envelopes.salvage(_read_change_lines(spark, sf_dir))


def redelivered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's content and would cause it to be ingested twice."""
    return quality.redeliveries(
        read_table(spark, sf_dir, "change_lines"),
        read_table(spark, sf_dir, "landing_files"),
    )


def decode_descriptors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each valid line's schema descriptor."""
    return descriptors.summarize_descriptors(
        decode(_read_change_lines(spark, sf_dir)), "line_id"
    )


def descriptor_field_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all fields declared in schema descriptors, with the number of lines using each."""
    return descriptors.field_catalog(decode(_read_change_lines(spark, sf_dir)))


def descriptor_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift over time for each descriptor."""
    return descriptors.detect_schema_drift(decode(_read_change_lines(spark, sf_dir)))


def descriptor_conformance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where change events violate their embedded schema descriptors."""
    return descriptors.find_conformance_problems(
        _read_change_lines(spark, sf_dir), "line_id"
    )
