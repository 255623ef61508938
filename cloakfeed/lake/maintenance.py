"""Lake maintenance: JSON Lines migration, compaction and repartitioning. Record text is preserved exactly."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions.times import YEAR_10000_MS, hour_folder
from cloakfeed.operators.audit import total_bytes
from cloakfeed.operators.envelopes import POSITION_COLUMNS, flat
from cloakfeed.operators.skew import with_group_stats
from cloakfeed.session import materialize, persisted
from cloakfeed.sinks.lake import Lake
from cloakfeed.sinks.staging import FILE_KEY
from cloakfeed.sinks.table import BatchTable
from cloakfeed.sources.lake import read_selected_files, extract_records, unpack_files

# Matches the part files written by this library, which are known to be JSON Lines.
_PART_FILE_PATTERN = r"\Apart-\d+-[0-9a-f]{32}\.json\.gz\z"


class MigrationResult(NamedTuple):
    """The migrated records, each with its source file and position, and the files that could not be read."""

    records: DataFrame
    damaged_files: DataFrame


def migrate(files: DataFrame, target: Lake) -> MigrationResult:
    """Rewrite the records in legacy ``files`` to ``target`` as JSON Lines, preserving the folder layout.

    Damaged files are listed in the target's ``_damaged`` table. After the write, record counts are
    reconciled against the target for every folder. Idempotent: a rerun writes nothing.
    """
    with persisted(
        unpack_files(files)
        .select("*", *flat(*POSITION_COLUMNS, "op", "after_doc"))
        .drop("payload")
    ) as unpacked:
        target.write(
            unpacked.filter(F.col("record_no").isNotNull()), commit="migration"
        )
        index = materialize(unpacked.drop("line"))

    damaged_table = BatchTable(
        target.spark, target.root.uri_of("_damaged"), "folder string, file_name string"
    )
    damaged_table.replace(index.filter("is_damaged").hint("rebalance"), 0)

    migrated = index.filter(F.col("record_no").isNotNull()).drop("is_damaged")
    deltas = migrated.select("folder", F.lit(1).alias("lost")).union(
        target.read().select("folder", F.lit(-1))
    )
    if (
        mismatch := deltas.groupBy("folder")
        .agg(F.sum("lost").alias("lost"))
        .filter(F.col("lost") != 0)
        .first()
    ):
        raise RuntimeError(
            f"record counts of {mismatch.folder} differ by {abs(mismatch.lost)} after the migration"
        )
    return MigrationResult(migrated, damaged_table.read())


def compact(lake: Lake, hours: tuple[datetime, datetime] | None = None) -> DataFrame:
    """Compact each folder's small and legacy files into as few full-sized files as possible.

    Skips full-sized, hidden and damaged files, as well as a folder's only small file, so a rerun rewrites
    nothing. Returns one row per folder with records: the readable file counts before and after, and the
    record count and document bytes read back from the result.
    """
    lake.recover()
    before = materialize(_readable_files(lake, hours))
    is_legacy = ~F.col("file_name").rlike(_PART_FILE_PATTERN)
    needs_compaction = (F.bool_or(is_legacy) | (F.count("*") > 1)).alias(
        "is_worthwhile"
    )
    candidates = before.filter(
        is_legacy | (F.col("file_bytes") < lake.file_bytes)
    ).select(*FILE_KEY)
    to_compact = materialize(
        with_group_stats(
            candidates,
            ["folder"],
            ["file_name"],
            needs_compaction,
            having=F.col("is_worthwhile"),
        )
    )
    after = before
    if not to_compact.isEmpty():
        lake.write(
            extract_records(read_selected_files(lake.root, to_compact)),
            replaces=to_compact,
        )
        after = _readable_files(lake, hours)

    totals = after.groupBy("folder").agg(
        F.sum("records").alias("records"),
        F.sum("after_bytes").alias("after_bytes"),
        F.count("*").alias("files_after"),
    )
    return (
        before.groupBy("folder")
        .agg(F.count("*").alias("files_before"))
        .join(totals.filter("records > 0"), "folder")
    )


def _readable_files(lake: Lake, hours: tuple[datetime, datetime] | None) -> DataFrame:
    by_file = (
        unpack_files(lake.files(hours))
        .filter(~F.col("is_damaged"))
        .groupBy(*FILE_KEY, "file_bytes")
    )
    return by_file.agg(
        F.count("record_no").alias("records"),
        total_bytes("payload.after").alias("after_bytes"),
    )


def repartition_by_event_hour(files: DataFrame, target: Lake) -> DataFrame:
    """Copy the records in ``files`` to ``target``, partitioned by event hour.

    A record without a valid source timestamp keeps its folder. Returns, per target folder, the number of
    ``records``, how many of them ``moved``, and the number of ``old_folders`` they came from.
    """
    event_ms = F.col("source_ts_ms")
    folder = F.when(
        event_ms.between(1, YEAR_10000_MS - 1), hour_folder(event_ms)
    ).otherwise(F.col("old_folder"))
    source_records = extract_records(files).select(
        F.col("folder").alias("old_folder"), *flat("source_ts_ms"), "line"
    )
    with persisted(
        source_records.select(folder.alias("folder"), "old_folder", "line")
    ) as repartitioned:
        target.write(repartitioned, commit="refiling")
        folder_pair_counts = materialize(
            repartitioned.groupBy("folder", "old_folder").count()
        )
    return folder_pair_counts.groupBy("folder").agg(
        F.sum("count").alias("records"),
        F.sum(
            F.when(F.col("folder") != F.col("old_folder"), F.col("count")).otherwise(0)
        ).alias("moved"),
        F.count("*").alias("old_folders"),
    )
