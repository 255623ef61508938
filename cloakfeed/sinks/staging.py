"""Hidden staging directory for a single lake write, with manifests of the files it adds and replaces.

Tasks write uniquely named part files and record them in Parquet manifests that Spark commits. Files from
failed or duplicate task attempts therefore appear in no manifest and are never published.
"""

import json
import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cloakfeed.session import limit_arrow_batches, get_shuffle_partitions
from cloakfeed.sinks.parts import PARTS_SCHEMA, RollingFileWriter
from cloakfeed.storage import Folder

FILE_KEY = ["folder", "file_name"]

_TASKS_PER_MERGE = 128
_TAILS_PER_TASK = 16


class StagingStats(NamedTuple):
    """Counts of staged ``files`` and ``tails``, plus the tails' min and max window and max origin."""

    files: int = 0
    tails: int = 0
    first_window: int | None = None
    last_window: int | None = None
    last_origin: int | None = None


class StagingArea:
    """Stages files of target size ``file_bytes`` in ``path`` (a new directory by default) under the lake ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        file_bytes: int | None = None,
        path: str | None = None,
    ):
        self._spark = spark
        self._root = root
        self._file_bytes = file_bytes
        self.path = path or f"_staging/{uuid.uuid4().hex}"
        self.parts = Folder(root.uri_of(f"{self.path}/parts"))
        self.tally = StagingStats()
        self.last_list: str | None = None

    def add_lines(self, lines_df: DataFrame, sort_partitions: bool) -> None:
        """Compress rows of ``folder``, ``window`` and ``line`` within each partition, in one pass with no shuffle."""
        if sort_partitions:
            indexed_df = lines_df.withColumn("arrival", F.monotonically_increasing_id())
            lines_df = indexed_df.sortWithinPartitions("folder", "window", "arrival")
        self._roll(
            lines_df.select(
                "folder", "window", F.spark_partition_id().alias("origin"), "line"
            ),
            -math.inf,
        )

    def merge_tails(
        self, open_from: float = math.inf, previous_manifest: str | None = None
    ) -> None:
        """Merge staged tails and those of a previous write into files, closing all windows before ``open_from``.

        Only compressed tails are shuffled, and each folder uses a tree merge, so a hot folder overloads no task.
        """
        origins_per_group = _TASKS_PER_MERGE
        while self.tally.tails and self.tally.last_origin >= origins_per_group:
            self._merge([self.last_list], origins_per_group, -math.inf)
            origins_per_group *= _TASKS_PER_MERGE
        if self.tally.tails or previous_manifest:
            self._merge(
                [path for path in (previous_manifest, self.last_list) if path],
                2**31,
                open_from,
            )

    def replace(self, files_df: DataFrame) -> None:
        """Record the existing files that the staged files will replace."""
        files_df.select(*FILE_KEY).write.parquet(
            self._root.uri_of(f"{self.path}/replaces")
        )

    def changes(self) -> DataFrame:
        """Return ``folder`` and ``file_name`` for each added or removed file. ``is_new`` is true for added files."""
        staged_df = self._read([f"{self.path}/lists"]).where(
            F.col("file_name").isNotNull()
        )
        added_df = staged_df.select(*FILE_KEY, F.lit(True).alias("is_new"))
        if not self.replaces_files():
            return added_df
        return added_df.union(
            self._read([f"{self.path}/replaces"]).select(*FILE_KEY, F.lit(False))
        )

    def replaces_files(self) -> bool:
        """Return whether ``replace`` was called."""
        return self._root.exists(f"{self.path}/replaces")

    def _merge(
        self, manifests: list[str], origins_per_group: int, open_from: float
    ) -> None:
        num_partitions = min(
            get_shuffle_partitions(self._spark), 1 + self.tally.tails // _TAILS_PER_TASK
        )
        is_recent = F.col("_metadata.file_path").contains(self.path).alias("is_recent")
        tails_df = (
            self._read(manifests)
            .where(F.col("file_name").isNull())
            .select("*", is_recent)
        )
        shuffled_df = tails_df.repartition(
            num_partitions,
            "folder",
            "window",
            F.floor(F.col("origin") / origins_per_group),
        )
        sorted_df = shuffled_df.sortWithinPartitions(
            "folder", "window", "is_recent", "origin"
        )
        self._roll(
            sorted_df.select("folder", "window", "origin", "tail", "member_ends"),
            open_from,
        )

    def _roll(self, df: DataFrame, open_from: float) -> None:
        limit_arrow_batches(df.sparkSession)
        parts_df = df.mapInArrow(
            RollingFileWriter(self.parts, self._file_bytes, open_from).roll,
            from_arrow_schema(PARTS_SCHEMA),
        )
        window, origin = (
            F.when(F.col("file_name").isNull(), F.col(name))
            for name in ("window", "origin")
        )
        metrics = (
            F.count("file_name"),
            F.count("tail"),
            F.min(window),
            F.max(window),
            F.max(origin),
        )
        observation, self.last_list = (
            Observation(),
            f"{self.path}/lists/{uuid.uuid4().hex}",
        )
        observed_df = parts_df.observe(
            observation,
            *(
                metric.alias(name)
                for metric, name in zip(metrics, StagingStats._fields)
            ),
        )
        observed_df.write.parquet(self._root.uri_of(self.last_list), compression="none")
        stats = StagingStats(**observation.get)
        self.tally = stats._replace(files=self.tally.files + stats.files)

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(from_arrow_schema(PARTS_SCHEMA))
        return reader.parquet(*map(self._root.uri_of, paths), recursiveFileLookup=True)


def pending_writes(
    spark: SparkSession, root: Folder
) -> Iterator[tuple[str, StagingArea]]:
    """Yield the commit name and staging area of each write that is committed but not yet fully published."""
    for commit in root.files("_pending"):
        try:
            marker = json.loads(root.read(f"_pending/{commit}"))
        except FileNotFoundError:
            # The writer finished publishing this commit after it was listed.
            continue
        yield commit, StagingArea(spark, root, path=marker["staging"])
