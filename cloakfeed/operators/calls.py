"""Service call traces, and reports on the service and the jobs that call it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloakfeed.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    from_epoch_ms,
    to_epoch_ms,
)
from cloakfeed.operators.skew import (
    broadcast_if_small,
    exact_percentiles,
    running_sum,
    slice_by_value,
    with_group_stats,
    with_ordered,
)
from cloakfeed.service.client import DEFAULT_CAPACITY, Client
from cloakfeed.service.retry import is_failure
from cloakfeed.session import temporary_conf, get_shuffle_partitions

TRACE_SCHEMA = """
    call_id bigint, lookup_id bigint, event_id bigint, job_id bigint, task_id bigint, attempt int,
    client_lib string, http_method string, url string, started_at timestamp_ntz,
    queue_ms bigint, latency_ms bigint, request_bytes bigint, status int, fault string
"""

# Slices of 2**20 ms, about 17 minutes.
_TIME_SLICE_BITS = 20
_CALLS_PER_TASK = 200_000
# Approximate shuffle size of one call. Grouping or sorting it takes ten times as much memory.
_PACKED_CALL_BYTES = 32


def call_traces(
    lookup_results: DataFrame,
    client: Client,
    *keep_columns: str,
    get_url: Column | None = None,
) -> DataFrame:
    """Explode a tracing client's ``lookup`` column into one row per call, in the schema these reports expect.

    Only ``keep_columns`` are passed through, which keeps documents out of the traces. For GETs, pass ``get_url``.
    """

    def duration_ms(start: str, end: str) -> Column:
        return ((F.col(end) - F.col(start)) / 1000).cast("long")

    lookups = lookup_results.select(
        *keep_columns,
        F.xxhash64(F.monotonically_increasing_id(), "lookup.calls.sent_us").alias(
            "lookup_id"
        ),
        F.lit(client.service.name).alias("client_lib"),
        F.lit("POST" if get_url is None else "GET").alias("http_method"),
        F.lit(client.url if get_url is None else get_url).alias("url"),
        "lookup.request_bytes",
        "lookup.calls",
    )
    lookup_columns = lookups.drop("calls").columns
    return lookups.select(*lookup_columns, F.inline("calls")).select(
        F.xxhash64("lookup_id", "attempt").alias("call_id"),
        *lookup_columns,
        "task_id",
        "attempt",
        from_epoch_ms(F.expr("sent_us div 1000")).alias("started_at"),
        duration_ms("ready_us", "sent_us").alias("queue_ms"),
        duration_ms("sent_us", "done_us").alias("latency_ms"),
        "status",
        "fault",
    )


def deduplicate_calls(traces: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``call_id`` and ``columns``, dropping the exact duplicates caused by at-least-once delivery."""
    return traces.select("call_id", *columns).distinct()


def started_ms() -> Column:
    """Return the time a traced call was sent, in epoch milliseconds."""
    return to_epoch_ms(F.col("started_at"))


def endpoint_metrics(traces: DataFrame) -> DataFrame:
    """Compute volume, retries, failures, queue time and exact latency percentiles per client, method and URL."""
    keys = ["client_lib", "http_method", "url"]
    queue_ms = F.col("queue_ms")
    metrics = exact_percentiles(
        deduplicate_calls(traces, *keys, "attempt", "status", "queue_ms", "latency_ms"),
        keys,
        F.col("latency_ms"),
        {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100},
        calls=F.lit(1),
        retries=(F.col("attempt") > 1).cast("int"),
        failures=is_failure(F.col("status")).cast("int"),
        queued=queue_ms.isNotNull().cast("int"),
        queued_ms=queue_ms.cast("double"),
    )
    lookup_counts = traces.groupBy(*keys).agg(
        F.count_distinct("lookup_id").alias("lookups")
    )
    return metrics.join(lookup_counts, keys).select(
        *keys,
        *("calls", "lookups", "retries", "failures"),
        F.try_divide("queued_ms", "queued").alias("mean_queue_ms"),
        *("p50_ms", "p95_ms", "p99_ms", "max_ms"),
    )


def latency_estimates(traces: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate latency percentiles per URL and hour, plus a per-URL rollup with a null ``hour_start``."""
    timed_traces = traces.filter(F.col("latency_ms").isNotNull())
    calls = deduplicate_calls(
        timed_traces,
        "url",
        floor_to(started_ms(), HOUR_MS).alias("hour_ms"),
        "latency_ms",
    )
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "latency_ms",
        [percentile / 100 for percentile in percentiles],
        int(1 / rank_error),
    )
    return (
        calls.groupingSets([["url", "hour_ms"], ["url"]], "url", "hour_ms")
        .agg(F.count("*").alias("calls"), estimates.alias("estimates"))
        .select(
            "url",
            from_epoch_ms(F.col("hour_ms")).alias("hour_start"),
            "calls",
            *(
                F.col("estimates")[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def rebuild_lookups(traces: DataFrame) -> DataFrame:
    """Aggregate attempts into one row per lookup. ``is_replay`` flags all but an event's first lookup."""
    calls = deduplicate_calls(
        traces,
        "lookup_id",
        "event_id",
        "attempt",
        "status",
        started_ms().alias("ms"),
        "latency_ms",
    )
    lookups = calls.groupBy("lookup_id").agg(
        F.min("event_id").alias("event_id"),
        F.count("*").alias("calls"),
        F.max(F.struct("attempt", "call_id", "status")).alias("last"),
        F.min("ms").alias("began_ms"),
        F.max(F.col("ms") + F.coalesce("latency_ms", F.lit(0))).alias("ended_ms"),
    )
    sort_key = F.struct("began_ms", "lookup_id")
    return with_group_stats(
        lookups, ["event_id"], ["lookup_id"], F.min(sort_key).alias("first")
    ).select(
        "lookup_id",
        "event_id",
        "calls",
        F.col("last.attempt").alias("last_attempt"),
        F.col("last.status").alias("final_status"),
        from_epoch_ms(F.col("began_ms")).alias("began_at"),
        (F.col("ended_ms") - F.col("began_ms")).alias("elapsed_ms"),
        (F.col("event_id").isNotNull() & (sort_key != F.col("first"))).alias(
            "is_replay"
        ),
    )


def concurrency_peaks(traces: DataFrame, job_settings: DataFrame) -> DataFrame:
    """Compute peak concurrent calls per job and task, and compare it with the job's configured capacity.

    Uses a sweep line instead of a self-join: each call emits +1 when it starts and -1 when it ends, and the
    running sum over time is the number in flight.
    """
    keys = ["job_id", "task_id"]
    calls = deduplicate_calls(
        traces.filter(F.col("latency_ms") > 0),
        *keys,
        started_ms().alias("ms"),
        "latency_ms",
    )
    deltas = F.stack(
        F.lit(2), "ms", F.lit(1), F.col("ms") + F.col("latency_ms"), F.lit(-1)
    ).alias("ms", "step")
    net_deltas = (
        calls.select(*keys, deltas)
        .groupBy(*keys, "ms")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    )
    sliced = slice_by_value(net_deltas, keys, "ms", _TIME_SLICE_BITS)
    concurrency = with_ordered(sliced, ["ms"], level=running_sum(F.col("step")))
    peaks = concurrency.groupBy(*keys).agg(
        F.sum("starts").alias("calls"),
        F.max("level").alias("peak"),
        from_epoch_ms(F.min_by("ms", F.struct(-F.col("level"), "ms"))).alias("peak_at"),
    )
    capacity = F.coalesce("async_capacity", F.lit(DEFAULT_CAPACITY))
    return peaks.join(job_settings, "job_id", "left").select(
        *peaks.columns,
        capacity.alias("capacity"),
        (F.col("peak") >= capacity).alias("saturated"),
    )


def outages(traces: DataFrame, min_calls: int = 3, min_minutes: int = 2) -> DataFrame:
    """Find runs of at least ``min_minutes`` consecutive minutes, each with an endpoint failure rate of 50% or more.

    A minute with fewer than ``min_calls`` calls is too small a sample, and ends the run.
    """
    calls = traces.withColumns(
        {
            "minute_ms": floor_to(started_ms(), MINUTE_MS),
            "failed": is_failure(F.col("status")),
        }
    )
    count_aggs = F.count("*").alias("calls"), F.count_if("failed").alias("failures")
    failing_minutes = (
        deduplicate_calls(calls, "url", "minute_ms", "failed")
        .groupBy("url", "minute_ms")
        .agg(*count_aggs)
        .filter(
            (F.col("calls") >= min_calls) & (2 * F.col("failures") >= F.col("calls"))
        )
    )
    # These window partitions hold at most one row per minute, regardless of an endpoint's call volume.
    row_number = (
        F.row_number().over(Window.partitionBy("url").orderBy("minute_ms")).cast("long")
    )
    run_window = Window.partitionBy("url", "run")
    outage_minutes = (
        failing_minutes.withColumn("run", F.col("minute_ms") - row_number * MINUTE_MS)
        .select(
            "url",
            "minute_ms",
            F.min("minute_ms").over(run_window).alias("start_ms"),
            (F.max("minute_ms").over(run_window) + MINUTE_MS).alias("end_ms"),
        )
        .filter(F.col("end_ms") - F.col("start_ms") >= min_minutes * MINUTE_MS)
    )
    outage_calls = calls.join(broadcast_if_small(outage_minutes), ["url", "minute_ms"])
    return (
        deduplicate_calls(
            outage_calls, "url", "start_ms", "end_ms", "failed", "event_id"
        )
        .groupBy(
            "url",
            from_epoch_ms(F.col("start_ms")).alias("outage_start"),
            from_epoch_ms(F.col("end_ms")).alias("outage_end"),
        )
        .agg(
            *count_aggs,
            F.count_distinct(F.when(F.col("failed"), F.col("event_id"))).alias(
                "events_hit"
            ),
        )
    )


def write_call_reports(
    traces: DataFrame, job_settings: DataFrame, path: str
) -> dict[str, DataFrame]:
    """Write the ``lookups``, ``outages`` and ``concurrency`` reports to a new directory, and read them back."""
    spark = traces.sparkSession
    with temporary_conf(spark, _shuffle_settings_for(spark, traces.count())):
        reports = {
            "lookups": rebuild_lookups(traces),
            "outages": outages(traces),
            "concurrency": concurrency_peaks(traces, job_settings),
        }
        for name, report in reports.items():
            report.write.parquet(f"{path}/{name}")
    return {
        name: spark.read.schema(report.schema).parquet(f"{path}/{name}")
        for name, report in reports.items()
    }


def _shuffle_settings_for(spark: SparkSession, calls: int) -> dict[str, int]:
    """Return settings that scale the partition count with call volume to bound task size. Small inputs need none."""
    num_tasks = calls // _CALLS_PER_TASK
    if num_tasks <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return {}
    return {
        "spark.sql.files.minPartitionNum": max(
            num_tasks, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.shuffle.partitions": max(num_tasks, get_shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _CALLS_PER_TASK
        * _PACKED_CALL_BYTES,
    }
