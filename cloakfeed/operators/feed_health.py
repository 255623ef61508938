"""Connector health metrics for the typed feed: capture lag, out-of-order events and snapshot progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions.envelope_format import SNAPSHOT_MARKERS
from cloakfeed.functions.times import HOUR_MS, MINUTE_MS, floor_to, from_epoch_ms
from cloakfeed.operators.envelopes import POSITION_COLUMNS
from cloakfeed.operators.skew import (
    exact_percentiles,
    running_max,
    slice_by_range,
    with_ordered,
)


def capture_lag(events: DataFrame) -> DataFrame:
    """Compute connector lag percentiles per shard and event-time hour. Negative lags are counted separately."""
    lag = F.col("ts_ms") - F.col("source_ts_ms")
    hourly = exact_percentiles(
        events.withColumn("hour_start", floor_to(F.col("source_ts_ms"), HOUR_MS)),
        ["rs", "hour_start"],
        F.when(lag >= 0, lag),
        {"p50_ms": 50, "p95_ms": 95, "max_ms": 100},
        events=F.lit(1),
        unknown=lag.isNull().cast("int"),
        clock_skewed=F.when(lag < 0, 1).otherwise(0),
    )
    return hourly.withColumn("hour_start", from_epoch_ms(F.col("hour_start")))


def lateness(events: DataFrame) -> DataFrame:
    """Measure lateness per shard against the maximum event time seen so far: the delay a watermark must allow."""
    arrival_order = ["received_at", "event_id"]
    sliced = slice_by_range(
        events.select("rs", *arrival_order, "source_ts_ms"), ["rs"], arrival_order
    )
    lateness_ms = F.col("newest_ms") - F.col("source_ts_ms")
    return (
        with_ordered(
            sliced, arrival_order, newest_ms=running_max(F.col("source_ts_ms"))
        )
        .groupBy("rs")
        .agg(
            F.count("*").alias("events"),
            F.count_if(lateness_ms > 0).alias("late"),
            F.count_if(lateness_ms > MINUTE_MS).alias("late_over_minute"),
            F.count_if(lateness_ms > HOUR_MS).alias("late_over_hour"),
            F.max(lateness_ms).alias("max_behind_ms"),
        )
    )


def snapshot_state(events: DataFrame) -> DataFrame:
    """Report snapshot read counts per collection, and whether the latest full snapshot completed."""
    snapshot_flag = F.col("snapshot_flag")
    source_ts_ms = F.col("source_ts_ms")
    last_read_ms = F.max(F.when(snapshot_flag == "true", source_ts_ms))
    last_end_ms = F.max(F.when(snapshot_flag == "last", source_ts_ms))
    state = (
        F.when(last_end_ms.isNull() & last_read_ms.isNull(), "incremental_only")
        .when(last_read_ms.isNull() | (last_end_ms >= last_read_ms), "finished")
        .otherwise("unfinished")
    )
    return (
        events.filter(snapshot_flag.isin("true", *SNAPSHOT_MARKERS))
        .groupBy("db", "coll")
        .agg(
            F.count_distinct(F.struct(*POSITION_COLUMNS)).alias("snapshot_reads"),
            F.count_distinct(
                F.when(snapshot_flag == "incremental", F.struct(*POSITION_COLUMNS))
            ).alias("incremental_reads"),
            F.count_distinct("doc_id").alias("documents"),
            F.min(source_ts_ms).alias("first_ms"),
            F.max(source_ts_ms).alias("last_ms"),
            state.alias("state"),
        )
    )
