"""Jobs on the typed change stream that reduce service calls or maintain the current state of each document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakfeed.functions.text import digest
from cloakfeed.operators.changes import (
    CHANGE_ORDER,
    newest_per_key,
    whole_document_changes,
)
from cloakfeed.operators.envelopes import POSITION_COLUMNS
from cloakfeed.operators.masking import mask_column
from cloakfeed.operators.skew import salted_join
from cloakfeed.service import Client
from cloakfeed.session import persisted
from cloakfeed.streaming.job import StreamJob, add_stateful_batch, keep_state_on_disk

_MAX_BROADCAST_DIGESTS = 500_000


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each non-null ``key`` in a stream, no matter how late duplicates arrive.

    Spark shuffles all rows for a key to the task that holds its state. To limit skew, duplicates within each
    Arrow batch are dropped before the shuffle, which reduces a hot key's volume by a factor of 10,000.
    """

    def is_first_in_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            # Dictionary indices are assigned in order of appearance, so a first occurrence raises the running max.
            running_max = np.maximum.accumulate(
                keys.dictionary_encode().indices.to_numpy()
            )
            yield pa.array(np.diff(running_max, prepend=-1) > 0)

    keep_state_on_disk(stream_df.sparkSession)
    return stream_df.filter(
        F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()(key)
    ).dropDuplicates([key])


class _ServiceLookupJob(StreamJob):
    def __init__(self, spark: SparkSession, progress_dir: str, client: Client):
        if client.on_error != "fail":
            raise ValueError(
                "this job would take a failed lookup for an absent document; use on_error='fail'"
            )
        super().__init__(spark, progress_dir)
        self._client = client


class DeduplicatingJob(_ServiceLookupJob):
    """Masks each distinct change and appends it to ``changes`` once. Redeliveries never reach the service.

    The state stores a digest per change rather than the document, and never expires.
    """

    def __init__(self, spark: SparkSession, progress_dir: str, client: Client):
        super().__init__(spark, progress_dir, client)
        self.changes = self.table(
            "changes",
            "rs string, source_ts_ms bigint, ord int, doc_id bigint, op string, after_doc string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        changes_df = stream_df.select(*POSITION_COLUMNS, "doc_id", "op", "after_doc")
        return deduplicate_stream(
            changes_df.withColumn("identity", digest(F.to_json(F.struct("*")))),
            "identity",
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        add_stateful_batch(
            self.changes, batch_df, batch_id, mask_column(batch_df, self._client)
        )


class CachingJob(_ServiceLookupJob):
    """Masks every event into ``masked``, calling the service only once per distinct document.

    ``answers`` caches each response by document digest, along with the event that triggered the request
    (``called`` is true for that event). The cache does not store the source documents.
    """

    def __init__(self, spark: SparkSession, progress_dir: str, client: Client):
        super().__init__(spark, progress_dir, client)
        self.answers = self.table(
            "answers", "document binary, answer string, asked_by bigint"
        )
        self.masked = self.table(
            "masked", "event_id bigint, after_doc string, called boolean"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "event_id", "after_doc", digest(F.col("after_doc")).alias("document")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.masked.has(batch_id):
            return
        with persisted(batch_df) as events_df:
            requests_df = (
                events_df.filter(F.col("document").isNotNull())
                .groupBy("document")
                .agg(
                    F.min("event_id").alias("asked_by"),
                    F.any_value("after_doc").alias("answer"),
                )
            )
            # For a small batch, broadcast the digests to filter the cache during the scan instead of shuffling it.
            digests_df = events_df.select("document")
            keys_df = (
                F.broadcast(digests_df)
                if events_df.count() <= _MAX_BROADCAST_DIGESTS
                else digests_df.distinct()
            )
            with persisted(
                self.answers.read().join(keys_df, "document", "left_semi")
            ) as cache_hits_df:
                responses_df = mask_column(
                    requests_df.join(cache_hits_df, "document", "left_anti"),
                    self._client,
                    "answer",
                )
                with persisted(
                    responses_df.select(cache_hits_df.columns)
                ) as new_entries_df:
                    self.answers.add(new_entries_df, batch_id)
                    joined_df = salted_join(
                        events_df.drop("after_doc"),
                        cache_hits_df.union(new_entries_df),
                        "document",
                        ["event_id"],
                        "left",
                    )
                    called = F.col("event_id").eqNullSafe(F.col("asked_by"))
                    self.masked.add(
                        joined_df.withColumns(
                            {"after_doc": F.col("answer"), "called": called}
                        ),
                        batch_id,
                    )


class CurrentDocumentsJob(_ServiceLookupJob):
    """Maintains each document's latest masked state. Only its last change in a batch triggers a service call.

    A deleted document remains in the table as a tombstone with a null ``after_doc``, so that a late-arriving
    older change cannot restore it.
    """

    def __init__(self, spark: SparkSession, progress_dir: str, client: Client):
        super().__init__(spark, progress_dir, client)
        self._states = self.table(
            "documents",
            "doc_id bigint, event_id bigint, db string, coll string, source_ts_ms bigint, ord int, after_doc string",
            _get_latest_states,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return whole_document_changes(stream_df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._states.add(
            mask_column(_get_latest_states(batch_df), self._client), batch_id
        )

    def documents(self) -> DataFrame:
        """Return the non-deleted documents, each with the change that produced its current state."""
        return self._states.read().filter(F.col("after_doc").isNotNull()).drop("ord")


def _get_latest_states(changes: DataFrame) -> DataFrame:
    return newest_per_key(changes, ["doc_id"], CHANGE_ORDER)
