"""Propagate source deletes by erasing each deleted document's prior records from the lake."""

import gzip
import hashlib
import io
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions.text import digest
from cloakfeed.lake.inspection import find_unlisted_files
from cloakfeed.operators.changes import CHANGE_ORDER
from cloakfeed.operators.envelopes import POSITION_COLUMNS, flat
from cloakfeed.operators.skew import with_group_stats
from cloakfeed.session import for_each_partition, materialize, get_shuffle_partitions
from cloakfeed.sinks.lake import Lake
from cloakfeed.sinks.staging import FILE_KEY
from cloakfeed.sinks.table import BatchTable
from cloakfeed.sources.lake import file_path, lake_files, split_by_parsing, unpack_files

_ERASURE_LOG_SCHEMA = "folder string, file_name string, modified_ms bigint, file_bytes bigint, erased bigint"


class ErasureResult(NamedTuple):
    """Cumulative ``erased`` record counts per folder, and the files that may still contain deleted records."""

    erased: DataFrame
    not_cleared: DataFrame


def find_deleted_positions(events_df: DataFrame) -> DataFrame:
    """Return the positions of each document's changes up to and including its last delete."""
    changes_df = events_df.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "op", "rs", *CHANGE_ORDER
    )
    sort_key = F.struct(*CHANGE_ORDER)
    last_delete = F.col("last_delete")
    last_delete_agg = F.max(F.when(F.col("op") == "d", sort_key)).alias("last_delete")
    deleted_df = with_group_stats(
        changes_df,
        ["doc_id"],
        ["event_id"],
        last_delete_agg,
        having=last_delete.isNotNull(),
    )
    return (
        deleted_df.filter(sort_key <= last_delete).select(*POSITION_COLUMNS).distinct()
    )


def erase_deleted(lake: Lake, events_df: DataFrame) -> ErasureResult:
    """Erase the records identified by ``find_deleted_positions``, rewriting only the affected files.

    Each file is overwritten atomically, so no copy of an erased record is left behind and readers see each
    retained record exactly once, even if a run is interrupted. A file whose records are all erased is kept as
    an empty file. Files that earlier jobs moved to ``_replaced`` are also processed. Counts are logged to the
    ``_erased`` table. Corrupt and hidden files are skipped and listed in ``_not_cleared``.
    """
    lake.recover()
    index_columns = (
        "modified_ms",
        "file_bytes",
        "is_damaged",
        *flat(*POSITION_COLUMNS),
        digest(F.col("line")).alias("record"),
    )
    replaced_df = lake_files(lake.spark, lake.root.uri_of("_replaced"))
    files_df = lake.files().union(
        replaced_df.withColumn("folder", F.concat(F.lit("_replaced/"), "folder"))
    )
    index_df = materialize(unpack_files(files_df).select(*FILE_KEY, *index_columns))
    to_erase_df = materialize(
        index_df.join(
            find_deleted_positions(events_df), list(POSITION_COLUMNS), "left_semi"
        )
    )

    # Write the log before rewriting files. A retry logs the same file version again, which is deduplicated.
    erasure_log = BatchTable(
        lake.spark,
        lake.root.uri_of("_erased"),
        _ERASURE_LOG_SCHEMA,
        lambda df: df.distinct(),
    )
    if not to_erase_df.isEmpty():
        counts_df = to_erase_df.groupBy(*FILE_KEY, "modified_ms", "file_bytes").agg(
            F.count("*").alias("erased")
        )
        erasure_log.add(counts_df, erasure_log.last_batch_id() + 1)
        _rewrite_without_records(
            lake, to_erase_df.select(file_path(), "record").distinct()
        )

    skipped_table = BatchTable(
        lake.spark, lake.root.uri_of("_not_cleared"), "folder string, file_name string"
    )
    skipped_df = (
        index_df.filter("is_damaged")
        .select(*FILE_KEY)
        .union(find_unlisted_files(lake).join(index_df, FILE_KEY, "left_anti"))
    )
    skipped_table.replace(
        skipped_df.hint("rebalance"), skipped_table.last_batch_id() + 1
    )
    return ErasureResult(
        erasure_log.read().groupBy("folder").agg(F.sum("erased").alias("erased")),
        skipped_table.read(),
    )


def _rewrite_without_records(lake: Lake, records_df: DataFrame) -> None:
    """Rewrite files without the given records. Matching by digest, not offset, makes task retries idempotent."""
    root = lake.root

    def rewrite_files(rows: Iterator[tuple]) -> None:
        for path, file_rows in groupby(rows, lambda row: row[0]):
            digests_to_erase = {record_digest for _, record_digest in file_rows}
            buffer, erased_count = io.BytesIO(), 0
            with gzip.open(buffer, "wb") as writer:
                for line in map(str.encode, split_by_parsing(root.read(path))):
                    if hashlib.sha256(line).digest() in digests_to_erase:
                        erased_count += 1
                    else:
                        writer.write(line + b"\n")
            if erased_count:
                root.write(path, buffer.getvalue())

    partitioned_df = records_df.repartition(
        get_shuffle_partitions(lake.spark), "path"
    ).sortWithinPartitions("path")
    for_each_partition(partitioned_df, rewrite_files)
