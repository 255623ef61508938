"""Batch queries on the typed change feed: documents, transactions and connector health."""

from pyspark.sql import DataFrame, SparkSession

from cloakfeed.operators import (
    changes,
    feed_health,
    profiling,
    seasonality,
    transactions,
)
from cloakfeed.session import new_work_dir
from cloakfeed.sinks.collections import CollectionTables
from cloakfeed.sinks.table import BatchTable
from cloakfeed.sources.tables import read_table


def _read_events(spark: SparkSession, sf_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, sf_dir, "change_events", spread)


def _publish_and_read(df: DataFrame, table_name: str) -> DataFrame:
    """Write ``df`` atomically to a new table and read it back."""
    table = BatchTable(
        df.sparkSession, new_work_dir(df.sparkSession, table_name), df.schema
    )
    table.replace(df, 0)
    return table.read()


def merge_changes_into_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change feed into a new copy of ``stored_docs``."""
    stored_df = read_table(spark, sf_dir, "stored_docs")
    return _publish_and_read(
        changes.merge_into_store(stored_df, _read_events(spark, sf_dir)),
        "merged-documents",
    )


def document_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a table of all document versions with their validity intervals (SCD Type 2)."""
    return _publish_and_read(
        changes.version_history(_read_events(spark, sf_dir)), "document-history"
    )


def apply_partial_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's current fields after applying partial updates."""
    return changes.current_fields(
        read_table(spark, sf_dir, "stored_docs"), _read_events(spark, sf_dir)
    )


def updated_field_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often updates set, remove or truncate each field."""
    return changes.edit_counts(_read_events(spark, sf_dir, spread=True))


def document_path_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the paths and value types in each collection's documents."""
    return profiling.profile_paths(_read_events(spark, sf_dir, spread=True))


def flatten_documents_to_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a typed table for each collection and return the inferred columns."""
    tables = CollectionTables(spark, new_work_dir(spark, "collections"))
    tables.load(_read_events(spark, sf_dir), 0)
    return tables.columns()


def unmasked_leak_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find change events that would leak plaintext email addresses into the lake."""
    return profiling.find_email_leaks(_read_events(spark, sf_dir))


def approx_distinct_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct changed documents per collection and day, per collection, and overall."""
    return profiling.distinct_documents(_read_events(spark, sf_dir))


def approx_hot_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that each account for at least 0.2% of service calls."""
    return profiling.find_hot_documents(_read_events(spark, sf_dir))


def assemble_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reassemble source transactions with their events in order."""
    return transactions.assemble(_read_events(spark, sf_dir))


def transaction_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per source transaction member, which scales to transactions of any size."""
    return transactions.transaction_members(_read_events(spark, sf_dir))


def transaction_replay_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign transactions to groups that can be replayed independently."""
    return transactions.assign_replay_groups(_read_events(spark, sf_dir))


def snapshot_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report snapshot progress per collection."""
    return feed_health.snapshot_state(_read_events(spark, sf_dir))


def capture_lag_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the connector's hourly capture lag per shard."""
    return feed_health.capture_lag(_read_events(spark, sf_dir))


def out_of_order_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report event lateness per shard."""
    return feed_health.lateness(_read_events(spark, sf_dir))


def forecast_hourly_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare forecast and actual hourly service calls per database for the last day."""
    return seasonality.forecast_calls(_read_events(spark, sf_dir))


def detect_feed_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect hourly anomalies in each shard's volume, lag, redeliveries and operation mix."""
    return seasonality.feed_anomalies(_read_events(spark, sf_dir))
