"""Inspection queries over lake records, as returned by ``cloakfeed.sources.lake.extract_records``."""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cloakfeed.functions.columns import explode_non_null
from cloakfeed.functions.documents import (
    allow_duplicate_keys,
    parse_object,
    string_value,
)
from cloakfeed.functions.text import is_visible
from cloakfeed.operators.envelopes import POSITION_COLUMNS, decode, flat
from cloakfeed.operators.skew import broadcast_if_small
from cloakfeed.session import temporary_conf, materialize, get_shuffle_partitions
from cloakfeed.sinks.lake import Lake
from cloakfeed.sources.lake import file_path

# Folders for job markers and file lists. They contain no data records.
_METADATA_FOLDERS = ("_pending", "_committed", "_damaged", "_erased", "_not_cleared")
_FILE_ENTRY_TYPE = pa.struct(
    {"folder": pa.string(), "file_name": pa.string(), "file_bytes": pa.int64()}
)
_ENVELOPES_PER_TASK = 150_000


def hourly_activity(records_df: DataFrame) -> DataFrame:
    """Return the record count and source timestamp range per folder, collection and operation."""
    return records_df.groupBy("folder", *flat("coll", "op")).agg(
        F.count("*").alias("records"),
        F.min("payload.source.ts_ms").alias("first_source_ms"),
        F.max("payload.source.ts_ms").alias("last_source_ms"),
    )


def find_invalid_documents(
    records_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return records whose document is neither null nor a token, adding a ``finding`` and omitting the text.

    A token is a JSON object whose only field is a string ``token``. Anything else is classified as
    ``empty``, ``unmasked``, ``error_page`` or ``other``.
    """
    allow_duplicate_keys(records_df.sparkSession)
    text, document = F.col("text"), F.col("document")
    finding = (
        F.when(
            text.isNull()
            | ((F.size(document) == 1) & string_value(document["token"]).isNotNull()),
            None,
        )
        .when(text == "", "empty")
        .when(F.map_contains_key(document, "_id"), "unmasked")
        .when(
            F.map_contains_key(document, "error") | text.startswith("<"), "error_page"
        )
        .otherwise("other")
    )
    # Skip parsing for tokens in the standard format, which covers nearly all documents.
    after = F.col("payload.after")
    candidates_df = records_df.withColumn(
        "text", F.when(~after.rlike(r'\A\{"token":"[\w-]*"\}\z'), after)
    )
    return candidates_df.withColumn("document", parse_object(text)).select(
        *passthrough_columns,
        explode_non_null(finding).alias("finding"),
        F.octet_length(text).cast("long").alias("after_bytes"),
    )


def distinct_databases(records_df: DataFrame) -> DataFrame:
    """Return the distinct ``db`` values of flattened records for joining to the feed, broadcast if small."""
    return broadcast_if_small(records_df.select("db").distinct())


def reconcile(events_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the positions where the lake's record count differs from the feed's document count.

    Only databases present in the lake are compared. The ``verdict`` is ``missing``,
    ``repeated``, or ``stray`` for a position that is absent from the feed.
    """
    actual_df = materialize(records_df.select(*flat(*POSITION_COLUMNS, "db")))
    expected_df = events_df.where(F.col("after_doc").isNotNull()).join(
        distinct_databases(actual_df), "db", "left_semi"
    )
    combined_df = expected_df.select(
        *POSITION_COLUMNS, F.lit(True).alias("is_sent")
    ).union(actual_df.select(*POSITION_COLUMNS, F.lit(False)))
    expected_count = F.col("expected")
    actual_count = F.col("found")
    return (
        combined_df.groupBy(*POSITION_COLUMNS)
        .agg(
            F.count_if("is_sent").alias("expected"),
            F.count_if(~F.col("is_sent")).alias("found"),
        )
        .where(expected_count != actual_count)
        .withColumn(
            "verdict",
            F.when(expected_count == 0, "stray")
            .when(actual_count < expected_count, "missing")
            .otherwise("repeated"),
        )
    )


def count_copies(lake: Lake, *key_columns: str) -> DataFrame:
    """Count the ``copies`` of each combination of the flattened ``key_columns``, treating nulls as equal.

    With few duplicates, a task holds nearly all of its input in memory, at many times its on-disk size. Parallelism on
    both sides of the shuffle therefore scales with the envelope count. The result is eagerly materialized to the shared folder.
    """
    spark, lines_df = lake.spark, lake.read()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(lines_df.count() / _ENVELOPES_PER_TASK),
    )
    partition_conf = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_conf(spark, partition_conf):
        return materialize(
            decode(lines_df, descriptors=False)
            .groupBy(*flat(*key_columns))
            .agg(F.count("*").alias("copies"))
        )


def file_sizes(lake: Lake) -> DataFrame:
    """Summarize the current files in one row. ``largest_bytes`` excludes single-envelope files, which cannot be split."""
    files_df = lake.read().groupBy("folder", "file_name", "file_bytes").count()
    return files_df.agg(
        F.sum("count").alias("envelopes"),
        F.count("*").alias("files"),
        F.sum("file_bytes").alias("total_bytes"),
        F.max(F.when(F.col("count") > 1, F.col("file_bytes"))).alias("largest_bytes"),
    ).fillna(0)


def folder_sizes(lake: Lake) -> DataFrame:
    """Return the number of ``envelopes`` and ``files`` and the compressed ``total_bytes`` per folder."""
    files_df = lake.read().groupBy("folder", "file_name", "file_bytes").count()
    return files_df.groupBy("folder").agg(
        F.sum("count").alias("envelopes"),
        F.count("*").alias("files"),
        F.sum("file_bytes").alias("total_bytes"),
    )


def find_unlisted_files(lake: Lake) -> DataFrame:
    """Return the ``folder`` and ``file_name`` of hidden or empty files, which Spark's readers skip.

    Executors list the lake breadth-first, one directory level at a time.
    """
    root = lake.root

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["path"].to_pylist()
        ):
            entries = [
                (folder, entry.base_name, entry.size) for entry in root.entries(folder)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(entries, _FILE_ENTRY_TYPE))

    level_dfs = []
    folders_df = lake.spark.range(1).select(F.lit("").alias("path"))
    while folder_count := folders_df.count():
        partitioned_df = folders_df.repartition(
            min(folder_count, get_shuffle_partitions(lake.spark))
        )
        level_dfs.append(
            materialize(
                partitioned_df.mapInArrow(
                    list_folders, from_arrow_type(_FILE_ENTRY_TYPE)
                )
            )
        )
        subfolders_df = (
            level_dfs[-1].where(F.col("file_bytes").isNull()).select(file_path())
        )
        folders_df = subfolders_df.where(~F.col("path").isin(*_METADATA_FOLDERS))
    files_df = reduce(DataFrame.union, level_dfs).where(F.col("file_bytes").isNotNull())
    return files_df.where(~is_visible(file_path()) | (F.col("file_bytes") == 0)).select(
        "folder", "file_name"
    )
