"""A Parquet table with exactly-once appends and merges, keyed by batch ID."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cloakfeed.session import create_empty_df, get_capped_shuffle_partitions
from cloakfeed.storage import Folder

_BATCHES_PER_TIER = 8
_LARGE_BATCH_BYTES = 128 << 20


class _Commit(NamedTuple):
    """A folder containing the rows of batches ``first_id`` through ``batch_id``, inclusive."""

    batch_id: int
    first_id: int
    size: int
    attempt: str

    @property
    def folder(self) -> str:
        return f"batch-{self.batch_id}-{self.attempt}"

    @property
    def marker(self) -> str:
        return ".".join(map(str, self))


class BatchTable:
    """A table that writes each batch to its own folder and then commits it with a marker file.

    Batch IDs must be increasing. Readers see only complete batches, and replaying a batch is a no-op.

    ``merge`` reduces any mix of old and new rows to the table's rows, for example by keeping the latest
    per key. The table is merge-on-read: a batch stores only its own rows. Writes occasionally run size-tiered
    compaction on recent batches whose combined size has reached that of the oldest among them. Small batches are
    thus compacted together, a large base is rewritten only after as much data has been added, and the number
    of folders grows logarithmically over time.

    Folders superseded by a compaction are deleted during the next one if this instance wrote them. Otherwise
    their markers are moved to ``_superseded``, which therefore lists the folders that are safe to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._root = Folder.at(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._written: set[_Commit] = set()

    def read(self, after_batch: int = -1) -> DataFrame:
        """Read the table as of its last commit, optionally only folders containing a batch after ``after_batch``."""
        commits = [
            commit
            for commit in _get_active_commits(self._commits())
            if commit.batch_id > after_batch
        ]
        df = self._scan(commits)
        return self._merge(df) if self._merge and len(commits) > 1 else df

    def last_batch_id(self) -> int:
        """Return the last committed batch ID, or -1 if there are no commits."""
        return max((commit.batch_id for commit in self._commits()), default=-1)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id <= self.last_batch_id()

    def add(self, df: DataFrame, batch_id: int) -> bool:
        """Append or merge a batch. Return False without evaluating ``df`` if the batch is already committed."""
        commits = self._commits()
        if commits and batch_id <= commits[-1].batch_id:
            return False
        df = df.select(self._schema.names)
        tier = self._full_tier(_get_active_commits(commits))
        if tier:
            df = self._scan(tier).unionByName(df)
        if self._merge:
            df = self._merge(df)
        elif tier:
            df = df.hint("rebalance", get_capped_shuffle_partitions(self._spark))
        self._commit(df, batch_id, tier[0].first_id if tier else batch_id)
        if tier:
            self._retire(commits)
        return True

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``, unless the batch is already committed."""
        if not self.has(batch_id):
            commits = self._commits()
            self._commit(df, batch_id, first_id=0)
            self._retire(commits)

    def _full_tier(self, active_commits: list[_Commit]) -> list[_Commit]:
        """Select the recent commits that are due for compaction. Large append-only commits are never compacted."""
        tier, newer_bytes = [], 0
        for index, commit in reversed(list(enumerate(active_commits))):
            if self._merge is None and commit.size >= _LARGE_BATCH_BYTES:
                break
            if commit.size <= newer_bytes:
                tier = active_commits[index:]
            newer_bytes += commit.size
        return (
            tier
            if len(tier) >= _BATCHES_PER_TIER
            or (self._merge and tier == active_commits)
            else []
        )

    def _commit(self, df: DataFrame, batch_id: int, first_id: int) -> None:
        commit = _Commit(batch_id, first_id, 0, uuid.uuid4().hex)
        df.select(self._schema.names).write.parquet(self._root.uri_of(commit.folder))
        commit = commit._replace(size=sum(self._root.files(commit.folder).values()))
        self._root.write(f"_commits/{commit.marker}")
        self._written.add(commit)

    def _retire(self, previous_commits: list[_Commit]) -> None:
        """Clean up superseded commits, retaining one generation that concurrent readers may still need."""
        for commit in set(previous_commits) - set(
            _get_active_commits(previous_commits)
        ):
            if commit in self._written:
                self._written.remove(commit)
                self._root.discard_scratch(f"_commits/{commit.marker}")
                self._root.discard_scratch(commit.folder)
            else:
                self._root.move(
                    f"_commits/{commit.marker}", f"_superseded/{commit.marker}"
                )

    def _commits(self) -> list[_Commit]:
        markers = (name.split(".") for name in self._root.files("_commits"))
        return sorted(
            _Commit(*map(int, int_fields), attempt) for *int_fields, attempt in markers
        )

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(self._root.uri_of(commit.folder) for commit in commits)
        )


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded by a later commit."""
    active_commits: list[_Commit] = []
    for commit in reversed(commits):
        if not active_commits or commit.batch_id < active_commits[-1].first_id:
            active_commits.append(commit)
    return active_commits[::-1]
