"""Streaming metrics for the change feed and service calls.

Change events and traces can arrive hours late, and the metrics must include all of them. Windows are therefore
never closed by a watermark: each batch is aggregated separately and merged into a table that late rows update.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloakfeed.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    from_epoch_ms,
    to_epoch_ms,
)
from cloakfeed.operators.skew import with_group_stats
from cloakfeed.service.retry import TOO_MANY_REQUESTS, is_failure
from cloakfeed.session import persisted
from cloakfeed.streaming.feed import deduplicate_stream
from cloakfeed.streaming.job import StreamJob, add_stateful_batch, with_event_time

OPERATIONS = {"creates": "c", "snapshot_reads": "r", "updates": "u", "deletes": "d"}

_PENDING_EVENTS_SCHEMA = """
    event_id bigint, event struct<db: string, coll: string, received_at: timestamp_ntz>,
    call struct<started_at: timestamp_ntz, latency_ms: bigint>
"""


def _sum_by_keys(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.drop(*keys).columns)
    )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


class EventTimeJob(StreamJob):
    """Records the event time and arrival delay of every change in ``timeline``, including late arrivals."""

    def __init__(self, spark: SparkSession, progress_dir: str):
        super().__init__(spark, progress_dir)
        self.timeline = self.table(
            "timeline",
            "event_id bigint, rs string, event_time timestamp_ntz, arrival_delay_ms bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_event_time(
            stream_df.select("event_id", "rs", "received_at", "source_ts_ms"),
            F.col("source_ts_ms"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time_ms = F.unix_millis("event_time")
        delay_ms = to_epoch_ms(F.col("received_at")) - event_time_ms
        timeline_df = batch_df.withColumns(
            {"event_time": from_epoch_ms(event_time_ms), "arrival_delay_ms": delay_ms}
        )
        add_stateful_batch(self.timeline, batch_df, batch_id, timeline_df)


class HourlyCountsJob(StreamJob):
    """Maintains ``counts`` of changes by operation type, per collection and event-time hour."""

    def __init__(self, spark: SparkSession, progress_dir: str):
        super().__init__(spark, progress_dir)
        counters_ddl = ", ".join(
            f"{name} bigint"
            for name in ("events", *OPERATIONS, "other_ops", "document_bytes")
        )
        self.counts = self.table(
            "counts",
            f"db string, coll string, hour_start timestamp_ntz, {counters_ddl}",
            _sum_by_keys(["db", "coll", "hour_start"]),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        op = F.col("op")
        return stream_df.select(
            "db",
            "coll",
            from_epoch_ms(floor_to(F.col("source_ts_ms"), HOUR_MS)).alias("hour_start"),
            F.lit(1).alias("events"),
            *(_indicator(op == code).alias(name) for name, code in OPERATIONS.items()),
            (1 - _indicator(op.isin(*OPERATIONS.values()))).alias("other_ops"),
            F.coalesce(F.octet_length("after_doc"), F.lit(0)).alias("document_bytes"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(batch_df, batch_id)


class ActivePeriodsJob(StreamJob):
    """Sessionizes each shard's events into active periods. A gap longer than ``idle_ms`` ends a period.

    Events are bucketed into time slots of ``idle_ms``. All events in a slot belong to the same period, so
    only one row per shard and slot is stored and sorted, regardless of the shard's volume.
    """

    def __init__(
        self, spark: SparkSession, progress_dir: str, idle_ms: int = MINUTE_MS
    ):
        super().__init__(spark, progress_dir)
        self._idle_ms = idle_ms
        self._slots = self.table(
            "slots",
            "rs string, slot bigint, first_ms bigint, last_ms bigint, events bigint, newest_source_ms bigint",
            lambda df: _aggregate_periods(df, "slot"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        received_ms = to_epoch_ms(F.col("received_at"))
        return stream_df.select(
            "rs",
            floor_to(received_ms, self._idle_ms).alias("slot"),
            received_ms.alias("first_ms"),
            received_ms.alias("last_ms"),
            F.lit(1).alias("events"),
            F.col("source_ts_ms").alias("newest_source_ms"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._slots.add(batch_df, batch_id)

    def periods(self) -> DataFrame:
        """Return all active periods so far, including those still open."""
        shard_window = Window.partitionBy("rs").orderBy("slot")
        is_new_period = (
            F.col("first_ms") - F.lag("last_ms").over(shard_window) > self._idle_ms
        )
        slots_df = self._slots.read().withColumn("opens", _indicator(is_new_period))
        return _aggregate_periods(
            slots_df.withColumn("period", F.sum("opens").over(shard_window)), "period"
        ).select(
            "rs",
            from_epoch_ms(F.col("first_ms")).alias("first_at"),
            from_epoch_ms(F.col("last_ms")).alias("last_at"),
            "events",
            "newest_source_ms",
        )


def _aggregate_periods(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy("rs", key).agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("events").alias("events"),
        F.max("newest_source_ms").alias("newest_source_ms"),
    )


class ErrorRateJob(StreamJob):
    """Counts total, failed and throttled calls per endpoint in sliding windows, deduplicated by ``call_id``."""

    def __init__(
        self,
        spark: SparkSession,
        progress_dir: str,
        duration: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, progress_dir)
        self._window = F.window("started_at", duration, slide)
        self._counts = self.table(
            "counts",
            "url string, window_start timestamp_ntz, calls bigint, failures bigint, throttled bigint",
            _sum_by_keys(["url", "window_start"]),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        status = F.col("status")
        return deduplicate_stream(
            stream_df.select("call_id", "url", "started_at", "status"), "call_id"
        ).select(
            "url",
            self._window.start.alias("window_start"),
            F.lit(1).alias("calls"),
            _indicator(is_failure(status)).alias("failures"),
            _indicator(status == TOO_MANY_REQUESTS).alias("throttled"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        add_stateful_batch(self._counts, batch_df, batch_id)

    def windows(self) -> DataFrame:
        """Return the counts and failure rate for all windows so far, including those still open."""
        return self._counts.read().withColumn(
            "failure_rate", F.col("failures") / F.col("calls")
        )


class UnansweredJob(StreamJob):
    """Joins the change stream with the ``calls`` stream to find documents with no response within the deadline.

    An event is answered by a successful call that starts and ends within ``deadline_ms`` after the event is received.
    Either side may arrive first, with any delay. Only unmatched rows are retained: an event is evicted once answered,
    and a call once it has been checked against its event. A call whose event never arrives or was already evicted
    is retained indefinitely, unless ``max_lateness`` (such as ``"12 hours"``) bounds how late an event can be.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress_dir: str,
        calls: DataFrame,
        deadline_ms: int = 2 * MINUTE_MS,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, progress_dir)
        self._calls = calls
        self._deadline_ms = deadline_ms
        self._max_lateness = max_lateness
        self.waiting = self.table("waiting", _PENDING_EVENTS_SCHEMA, self._unmatched)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event = F.struct("db", "coll", "received_at").alias("event")
        call = F.struct(
            "started_at", F.coalesce("latency_ms", F.lit(0)).alias("latency_ms")
        ).alias("call")
        events_df = stream_df.filter(F.col("after_doc").isNotNull()).select(
            "event_id", event
        )
        successful_calls_df = self._calls.filter(
            F.col("event_id").isNotNull() & ~is_failure(F.col("status"))
        )
        return events_df.unionByName(
            successful_calls_df.select("event_id", call), allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as cached_df:
            self.waiting.add(cached_df, batch_id)

    def unanswered(self) -> DataFrame:
        """Return the events that no call has answered so far."""
        return (
            self.waiting.read()
            .filter(F.col("event").isNotNull())
            .select("event_id", "event.*")
        )

    def _unmatched(self, df: DataFrame) -> DataFrame:
        """Return unanswered events and unmatched calls, using salted aggregation to avoid skew on hot event IDs."""
        delay_ms = to_epoch_ms(F.col("call.started_at")) - to_epoch_ms(
            F.col("received_at")
        )
        meets_deadline = (delay_ms >= 0) & (
            F.col("call.latency_ms") <= self._deadline_ms - delay_ms
        )
        enriched_df = with_group_stats(
            df, ["event_id"], ["call"], F.max("event.received_at").alias("received_at")
        )
        pending_call = F.when(F.col("received_at").isNull(), F.col("call")).alias(
            "call"
        )
        unmatched_df = (
            enriched_df.select(
                "event_id",
                "event",
                pending_call,
                F.coalesce(meets_deadline, F.lit(False)).alias("answers"),
            )
            .groupBy("event_id", "call")
            .agg(
                F.any_value("event", True).alias("event"),
                F.bool_or("answers").alias("is_answered"),
            )
            .filter(~F.col("is_answered"))
            .select(*df.columns)
        )
        if self._max_lateness is None:
            return unmatched_df
        retention_cutoff = df.agg(
            F.max("call.started_at") - F.expr(f"INTERVAL '{self._max_lateness}'")
        ).scalar()
        return unmatched_df.filter(
            F.col("call").isNull() | (F.col("call.started_at") >= retention_cutoff)
        )
