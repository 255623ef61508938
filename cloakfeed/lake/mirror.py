"""A typed Parquet mirror of the JSON lake for analysts, synced incrementally by hourly partition."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions.text import safe_folder_name
from cloakfeed.operators.envelopes import FLAT_NAMES, flat
from cloakfeed.session import materialize, create_empty_df
from cloakfeed.sinks.lake import Lake
from cloakfeed.sinks.staging import FILE_KEY
from cloakfeed.sinks.table import BatchTable
from cloakfeed.sources.files import list_existing_uris
from cloakfeed.sources.lake import hour_folders, read_selected_files, unpack_files
from cloakfeed.storage import Folder

_MANIFEST_SCHEMA = (
    "folder string, files struct<count: bigint, fingerprint: bigint>, load string"
)


class LakeMirror:
    """Mirrors ``lake`` to a table at ``path``, with a column for every payload and source field.

    Each sync writes the changed partitions to a new load folder, then commits a small manifest mapping each
    partition to its load, so readers never see a partially synced hour. Unreferenced loads may be deleted.
    """

    def __init__(self, lake: Lake, path: str):
        self._lake = lake
        self._root = Folder.at(lake.spark, path)
        self.hours = BatchTable(
            lake.spark, self._root.uri_of("_hours"), _MANIFEST_SCHEMA
        )

    def sync(self) -> DataFrame:
        """Sync with the lake, reading only the files in changed partitions. Returns each changed ``folder``."""
        self._lake.recover()
        listing = self._lake.files().drop("content")
        fingerprint = F.bit_xor(
            F.xxhash64("file_name", "file_bytes", "modified_ms")
        ).alias("fingerprint")
        current_state = listing.groupBy("folder").agg(
            F.struct(F.count("*").alias("count"), fingerprint).alias("now")
        )
        compared = materialize(current_state.join(self.hours.read(), "folder", "full"))
        is_changed = ~F.col("now").eqNullSafe(F.col("files"))
        changed = compared.filter(is_changed).select("folder")
        if changed.isEmpty():
            return changed

        load_id = f"load-{uuid.uuid4().hex}"
        typed = _read_typed_records(
            read_selected_files(
                self._lake.root, listing.join(changed, "folder", "left_semi")
            )
        )
        by_hour = typed.withColumn("hour", safe_folder_name(F.col("folder"))).hint(
            "rebalance", "hour"
        )
        by_hour.write.partitionBy("is_damaged", "hour").parquet(
            self._root.uri_of(load_id)
        )
        manifest = compared.filter(F.col("now").isNotNull()).withColumns(
            {
                "files": F.col("now"),
                "load": F.when(is_changed, load_id).otherwise(F.col("load")),
            }
        )
        self.hours.replace(manifest.hint("rebalance"), self.hours.last_batch_id() + 1)
        return changed

    def read(self, hours: tuple[datetime, datetime] | None = None) -> DataFrame:
        """Read the records as of the last sync. ``hours`` prunes partitions before their files are listed."""
        manifest = self.hours.read()
        return self._scan(
            (
                manifest.filter(F.col("folder").isin(list(hour_folders(*hours))))
                if hours
                else manifest
            ),
            "false",
        )

    def damaged_files(self) -> DataFrame:
        """Return the non-hidden files that were unreadable at the last sync and so contribute no records."""
        return self._scan(self.hours.read(), "true").select(*FILE_KEY)

    def _scan(self, manifest: DataFrame, is_damaged: str) -> DataFrame:
        spark = self._lake.spark
        schema = (
            _read_typed_records(
                create_empty_df(
                    spark, "folder string, file_name string, content binary"
                )
            )
            .drop("is_damaged")
            .schema
        )
        path = F.concat(
            "load",
            F.lit(f"/is_damaged={is_damaged}/hour="),
            safe_folder_name(F.col("folder")),
        )
        uris = list_existing_uris(self._root, manifest.select(path))
        return (
            spark.read.schema(schema).parquet(*uris)
            if uris
            else create_empty_df(spark, schema)
        )


def _read_typed_records(files: DataFrame) -> DataFrame:
    unpacked = unpack_files(files).filter(
        F.col("is_damaged") | F.col("record_no").isNotNull()
    )
    return unpacked.select("is_damaged", *FILE_KEY, *flat(*FLAT_NAMES))
