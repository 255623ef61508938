"""Exactly-once sink that writes lines to a data lake as ``<folder>/*.json.gz`` files of a target size.

Tasks write files to a hidden staging directory. A small marker file then commits them, and tasks rename them
to their final paths. If a run fails before writing the marker, none of its output is visible. Once the marker
exists, this library's readers see the whole write, and the next run can complete it without recomputation.
"""

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakfeed.functions.times import hour_folder, processing_time_ms
from cloakfeed.operators.envelopes import encode
from cloakfeed.session import for_each_partition
from cloakfeed.sinks.staging import FILE_KEY, StagingArea, pending_writes
from cloakfeed.sources.lake import file_path, lake_files, read_lake
from cloakfeed.storage import Folder

DEFAULT_FILE_BYTES = 1 << 20

_MAX_CONCURRENT_MOVES = 8


class Lake:
    """A data lake at ``path`` whose files roll at ``file_bytes`` compressed bytes.

    Only one writer may replace files at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_bytes: int = DEFAULT_FILE_BYTES
    ):
        if file_bytes < 1:
            raise ValueError("file_bytes must be positive")
        self.spark = spark
        self.root = Folder.at(spark, path)
        self.file_bytes = file_bytes

    def read(self) -> DataFrame:
        """Read all committed lines; see ``read_lake``."""
        return read_lake(self.spark, self.root.uri)

    def files(self, hour_range: tuple[datetime, datetime] | None = None) -> DataFrame:
        """List the files visible to readers; see ``lake_files``."""
        return lake_files(self.spark, self.root.uri, hour_range)

    def has(self, commit: str) -> bool:
        """Return whether a write with the given name has been committed."""
        return self.root.exists(f"_pending/{commit}") or self.root.exists(
            f"_committed/{commit}"
        )

    def recover(self) -> None:
        """Complete committed writes that were interrupted before all their files were moved."""
        for commit, staging in pending_writes(self.spark, self.root):
            try:
                self._move_into_place(commit, staging)
                self.root.move(f"_pending/{commit}", f"_committed/{commit}")
            except Exception:
                # The original writer may still be running and may have completed the commit concurrently.
                if self.root.exists(f"_pending/{commit}"):
                    raise

    def write_envelopes(
        self,
        envelopes: DataFrame,
        clock: Column | None = None,
        commit: str | None = None,
    ) -> None:
        """Encode ``payload`` and the optional ``schema`` column, and write them to hourly partitions by ``clock``.

        ``clock`` is a timestamp in epoch milliseconds and defaults to processing time.
        """
        folder = hour_folder(processing_time_ms() if clock is None else clock)
        line = encode(
            *(
                F.col(name)
                for name in ("payload", "schema")
                if name in envelopes.columns
            )
        )
        self.write(
            envelopes.select(folder.alias("folder"), line.alias("line")),
            commit,
            regroup=clock is not None,
        )

    def write(
        self,
        lines: DataFrame,
        commit: str | None = None,
        regroup: bool = True,
        replaces: DataFrame | None = None,
    ) -> None:
        """Append ``lines`` (``folder``, ``line``) in one pass. Each folder gets full-size files plus one smaller file.

        Args:
            commit: Commit name, used as an idempotency key. A second write with the same name is a no-op.
            regroup: Whether to sort lines by folder within each task. Disable when writing to a single folder.
            replaces: ``folder`` and ``file_name`` of the files that this write supersedes. They are
                never deleted, but archived under ``_replaced/<commit>``, which readers ignore.
        """
        commit = commit or uuid.uuid4().hex
        self.recover()
        if self.has(commit):
            return
        staging = self.new_staging()
        staging.add_lines(
            lines.select("folder", F.lit(0).cast("long").alias("window"), "line"),
            regroup,
        )
        staging.merge_tails()
        if replaces is not None:
            staging.replace(replaces)
        self.commit(commit, staging)
        self.root.discard_scratch(staging.path)

    def new_staging(self) -> StagingArea:
        """Create a staging area for a new write."""
        return StagingArea(self.spark, self.root, self.file_bytes)

    def commit(self, name: str, staging: StagingArea, **metadata: object) -> None:
        """Commit the staged files to the lake, storing ``metadata`` in the marker ``_committed/<name>``."""
        self.root.write(
            f"_pending/{name}",
            json.dumps({"staging": staging.path, **metadata}).encode(),
        )
        if staging.tally.files or staging.replaces_files():
            self._move_into_place(name, staging)
        self.root.move(f"_pending/{name}", f"_committed/{name}")

    def _move_into_place(self, commit: str, staging: StagingArea) -> None:
        """Move staged files to their final paths and archive the files they replace.

        Replacements are ordered by folder, so readers that ignore commit markers see few partially updated folders.
        """
        changes_df = staging.changes()
        root = self.root
        parts_dir = f"{staging.path}/parts"
        if staging.replaces_files():
            changes_df = changes_df.orderBy(*FILE_KEY)

        def move_file(path: str, is_new: bool) -> None:
            root.move(
                *(
                    (f"{parts_dir}/{path}", path)
                    if is_new
                    else (path, f"_replaced/{commit}/{path}")
                )
            )

        def move_files(rows: Iterator[tuple]) -> None:
            with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
                for batch in batched(rows, _MAX_CONCURRENT_MOVES):
                    list(pool.map(move_file, *zip(*batch)))

        for_each_partition(changes_df.select(file_path(), "is_new"), move_files)
