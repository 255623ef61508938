"""Readers for the Parquet tables in a data folder, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "change_lines": "line_id bigint, file_id bigint, line_no bigint, line string",
    "landing_files": "file_id bigint, file_path string, arrived_at timestamp_ntz, crlf boolean, final_newline boolean",
    "change_events": """
        event_id bigint, received_at timestamp_ntz, doc_id bigint, op string,
        after_doc string, patch_doc string, filter_doc string,
        update_description struct<
            removed_fields: array<string>,
            updated_fields: string,
            truncated_arrays: array<struct<field: string, size: int>>>,
        ts_ms bigint, txn struct<id: string, total_order: bigint, data_collection_order: bigint>,
        connector string, connector_version string, origin string, rs string, db string, coll string,
        source_ts_ms bigint, ord int, snapshot_flag string,
        h bigint, tord bigint, stxnid string, lsid string, txn_number bigint, seq string
    """,
    "stored_docs": "doc_id bigint, db string, coll string, body string, as_of_ms bigint",
    "service_replies": "event_id bigint, attempt int, latency_ms bigint, status int, body string, fault string",
    "call_traces": """
        call_id bigint, lookup_id bigint, event_id bigint, job_id bigint, task_id bigint, attempt int,
        client_lib string, http_method string, url string, started_at timestamp_ntz,
        queue_ms bigint, latency_ms bigint, request_bytes bigint, status int, fault string
    """,
    "lake_files": "lake_file_id bigint, folder string, file_name string, written_at timestamp_ntz, content binary",
    "job_settings": """
        job_id bigint, job_name string, source_dir string, output_dir string, service_url string,
        async_capacity int, timeout_s int
    """,
    "documents": "doc_id bigint, text string",
}


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table as a batch. Set ``spread`` for jobs with expensive per-row work; see ``repartition_if_small``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    return repartition_if_small(df) if spread else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that has too few input splits to use every core. Larger tables are not shuffled."""
    return _repartition_by_id(df) if _has_too_few_splits(df) else df


def stream_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table as a stream that also picks up files added later."""
    # Spark streams only from directories and globs; the braces form a glob that also matches a single file.
    stream_df = spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{folder}/{{{name}.parquet}}"
    )
    return (
        _repartition_by_id(stream_df)
        if spread and _has_too_few_splits(read_table(spark, folder, name))
        else stream_df
    )


def _repartition_by_id(df: DataFrame) -> DataFrame:
    """Hash-partition by the ID in the first column, since round-robin partitioning would trigger a sort."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )


def _has_too_few_splits(df: DataFrame) -> bool:
    """Return whether the table has too few non-empty splits to use the available cores.

    Spark creates a split per core even for a single small file, but only splits containing a row group have data.
    """
    splits = df.rdd.getNumPartitions()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        splits < 2 * cores and 2 * min(splits, len(df.inputFiles()) or splits) <= cores
    )
