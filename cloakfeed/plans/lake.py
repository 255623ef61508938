"""Queries that write a new lake or audit the existing one in the ``lake_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakfeed.functions.times import to_epoch_ms
from cloakfeed.lake import inspection, maintenance
from cloakfeed.operators.audit import folder_summary
from cloakfeed.operators.envelopes import decode, event_payload
from cloakfeed.session import new_work_dir
from cloakfeed.sinks.lake import Lake
from cloakfeed.sources.lake import extract_records
from cloakfeed.sources.tables import read_table


def _read_existing_lake_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "lake_files", spread=True).drop("written_at")


def write_hourly_gzip_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the typed feed partitioned by arrival hour, then read it back and summarize each partition."""
    lake = Lake(spark, new_work_dir(spark, "lake"))
    envelopes_df = read_table(spark, sf_dir, "change_events", spread=True).withColumn(
        "payload", event_payload()
    )
    lake.write_envelopes(envelopes_df, clock=to_epoch_ms(F.col("received_at")))
    return folder_summary(lake.read())


def write_bounded_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all valid lines to the current hour's partition and report the resulting file sizes."""
    lake = Lake(spark, new_work_dir(spark, "lake"))
    lake.write_envelopes(decode(read_table(spark, sf_dir, "change_lines", spread=True)))
    return inspection.file_sizes(lake)


def rebucket_by_event_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a copy of the lake partitioned by event hour and count the records that moved."""
    return maintenance.repartition_by_event_hour(
        _read_existing_lake_files(spark, sf_dir),
        Lake(spark, new_work_dir(spark, "lake")),
    )


def reconcile_feed_with_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find change events that are missing from the lake, duplicated in it, or absent from the feed."""
    return inspection.reconcile(
        read_table(spark, sf_dir, "change_events"),
        extract_records(_read_existing_lake_files(spark, sf_dir)),
    )


def audit_lake_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lake records whose document contains something other than a token."""
    return inspection.find_invalid_documents(
        extract_records(_read_existing_lake_files(spark, sf_dir)),
        "lake_file_id",
        "record_no",
        "folder",
    )
