"""Forecast service load and detect shard anomalies using the feed's daily seasonality.

The feed is first aggregated to one row per key and hour, so later steps scale with the time range
rather than the number of events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakfeed.functions.times import (
    DAY_MS,
    HOUR_MS,
    floor_to,
    from_epoch_ms,
    hour_of_day,
    to_epoch_ms,
)
from cloakfeed.session import materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Events that may be trimmed from each end of a shard's active span: this count or fraction, whichever is larger.
_OUTLIER_EVENTS = 3
_OUTLIER_FRACTION = 0.001


def forecast_calls(events_df: DataFrame) -> DataFrame:
    """Return ``actual`` and ``forecast`` hourly calls per database, using the last 24 hours as a holdout set.

    The forecast is the median of the same and adjacent hours on earlier days. The median is robust to
    one-off spikes, such as snapshots. With less than a day of training data, gaps fall back to the mean.
    """
    hour_ms, calls = F.col("hour_ms"), F.col("calls")
    documents_df = events_df.filter(F.col("after_doc").isNotNull())
    counts_df = materialize(
        documents_df.groupBy("db", _arrival_hour()).agg(F.count("*").alias("calls"))
    )
    first_ms, last_ms = (
        bound or 0 for bound in counts_df.agg(F.min(hour_ms), F.max(hour_ms)).first()
    )
    calendar_df = _explode_hours(
        counts_df.select("db").distinct(), F.lit(first_ms).cast("long"), F.lit(last_ms)
    )
    hourly_df = calendar_df.join(counts_df, ["db", "hour_ms"], "left").fillna(
        0, ["calls"]
    )

    train_df = hourly_df.filter(hour_ms <= last_ms - DAY_MS)
    means_df = (
        train_df.groupBy("db").agg(F.avg(calls).alias("mean")).filter(F.col("mean") > 0)
    )
    return (
        _with_seasonal_median(
            hourly_df.filter(hour_ms > last_ms - DAY_MS), train_df, "db", calls
        )
        .join(means_df, "db")
        .select(
            "db",
            from_epoch_ms(hour_ms).alias("hour_start"),
            calls.alias("actual"),
            F.coalesce("usual", "mean").alias("forecast"),
        )
    )


def feed_anomalies(events_df: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return the hours in which a shard's robust z-score against its own baseline exceeds ``threshold``.

    ``anomaly`` is ``stall`` or ``flood`` for volume relative to that time of day, ``lag`` for median
    capture lag, ``replay`` for the fraction of redelivered events, and ``deletes`` or ``snapshot`` for
    the fraction of those operations. ``observed`` and ``expected`` use the corresponding metric's units.

    The volume baseline uses only the shard's active span, so outlier timestamps and late starts do not
    bias it. A shard that stops sending while others continue is treated as stalled.
    """
    stats_df = materialize(_hourly_shard_stats(events_df))
    spans_df = materialize(_active_spans(stats_df))
    feed_end_ms = F.lit(spans_df.agg(F.max("last_ms")).first()[0] or 0)
    calendar_df = _explode_hours(spans_df, F.col("first_ms"), feed_end_ms).select(
        "rs", "hour_ms"
    )
    hourly_df = (
        calendar_df.join(stats_df, ["rs", "hour_ms"], "full")
        .join(spans_df, "rs")
        .fillna(0, ["events"])
    )
    count = F.col("events")
    shard_window = Window.partitionBy("rs")

    def build_signal(
        high_label: str,
        low_label: Column | None,
        observed: Column,
        expected: Column,
        deviation: Column,
    ) -> Column:
        label = F.when(deviation > 0, high_label).otherwise(F.lit(low_label))
        return F.struct(
            label, observed.cast("double"), expected.cast("double"), deviation
        )

    # Deviations are variance-stabilized so that random noise has a standard deviation of about 1. This
    # avoids false positives in low-volume hours, where ratios and medians are noisy.
    def build_ratio_signal(label: str, column: str) -> Column:
        observed = F.try_divide(column, count)
        expected = F.sum(column).over(shard_window) / F.sum(count).over(shard_window)
        deviation = (
            2 * F.sqrt(count) * (F.asin(F.sqrt(observed)) - F.asin(F.sqrt(expected)))
        )
        return build_signal(label, None, observed, expected, deviation)

    # A shard's first hour and the feed's last hour are partial, so low volume there is not a stall.
    is_full_hour = (F.col("hour_ms") > F.col("first_ms")) & (
        F.col("hour_ms") < feed_end_ms
    )
    lag = F.col("lag_ms")
    baseline_lag = F.median("lag_ms").over(shard_window)
    signals = F.array(
        build_signal(
            "flood",
            F.when(is_full_hour, "stall"),
            count,
            F.col("usual"),
            2 * (F.sqrt(count) - F.sqrt("usual")),
        ),
        build_signal(
            "lag",
            None,
            lag,
            baseline_lag,
            (F.log1p(lag) - F.log1p(baseline_lag)) * F.log1p(count) / 2,
        ),
        build_ratio_signal("replay", "repeats"),
        build_ratio_signal("deletes", "deletes"),
        build_ratio_signal("snapshot", "reads"),
    ).cast(
        "array<struct<anomaly:string,observed:double,expected:double,departure:double>>"
    )
    robust_sigma = _MAD_TO_SIGMA * F.median(F.abs("departure")).over(
        Window.partitionBy("rs", "signal")
    )
    return (
        _with_seasonal_median(
            hourly_df,
            hourly_df.filter(
                F.col("hour_ms").between(F.col("first_ms"), F.col("last_ms"))
            ),
            "rs",
            count,
        )
        .withColumn("signals", signals)
        .select(
            "rs", "hour_ms", "events", F.posexplode("signals").alias("signal", "values")
        )
        .select(
            "rs",
            from_epoch_ms(F.col("hour_ms")).alias("hour_start"),
            "events",
            "signal",
            "values.*",
        )
        .withColumn("score", F.abs("departure") / F.greatest(robust_sigma, F.lit(1.0)))
        .filter(F.col("anomaly").isNotNull() & (F.col("score") > threshold))
        .select(
            "rs", "hour_start", "anomaly", "events", "observed", "expected", "score"
        )
    )


def _arrival_hour() -> Column:
    return floor_to(to_epoch_ms(F.col("received_at")), HOUR_MS).alias("hour_ms")


def _hourly_shard_stats(events_df: DataFrame) -> DataFrame:
    lag = F.col("ts_ms") - F.col("source_ts_ms")
    totals_df = events_df.groupBy("rs", _arrival_hour()).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("op") == "d").alias("deletes"),
        F.count_if(F.col("op") == "r").alias("reads"),
        F.percentile_approx(F.when(lag >= 0, lag), 0.5, 1000).alias("lag_ms"),
    )
    first_deliveries_df = events_df.groupBy("rs", "source_ts_ms", "ord").agg(
        F.min("received_at").alias("received_at")
    )
    unique_counts_df = first_deliveries_df.groupBy("rs", _arrival_hour()).agg(
        F.count("*").alias("fresh")
    )
    duplicate_count = F.col("events") - F.coalesce("fresh", F.lit(0))
    return totals_df.join(unique_counts_df, ["rs", "hour_ms"], "left").withColumn(
        "repeats", duplicate_count
    )


def _active_spans(hourly_df: DataFrame) -> DataFrame:
    """Return each shard's first and last active hour (``first_ms``, ``last_ms``), trimming outliers at both ends."""
    shard_window = Window.partitionBy("rs")
    total = F.sum("events").over(shard_window)
    cumulative = F.sum("events").over(shard_window.orderBy("hour_ms"))
    trim_count = F.least(
        F.greatest(total * _OUTLIER_FRACTION, F.lit(_OUTLIER_EVENTS)), total / 4
    )
    flagged_df = hourly_df.withColumns(
        {
            "has_begun": cumulative > trim_count,
            "goes_on": total - cumulative + F.col("events") > trim_count,
        }
    )
    active_df = flagged_df.filter(F.col("has_begun") & F.col("goes_on"))
    return active_df.groupBy("rs").agg(
        F.min("hour_ms").alias("first_ms"), F.max("hour_ms").alias("last_ms")
    )


def _explode_hours(keys_df: DataFrame, first_ms: Column, last_ms: Column) -> DataFrame:
    """Expand each row to one row per ``hour_ms`` in the inclusive range, chunking by year to bound array size."""
    year_ms = 365 * DAY_MS
    years_df = keys_df.withColumn(
        "year_ms", F.explode(F.sequence(first_ms, last_ms, F.lit(year_ms)))
    )
    hours = F.sequence(
        "year_ms",
        F.least(last_ms, F.col("year_ms") + (year_ms - HOUR_MS)),
        F.lit(HOUR_MS),
    )
    return years_df.withColumn("hour_ms", F.explode(hours)).drop("year_ms")


def _with_seasonal_median(
    hourly_df: DataFrame, history_df: DataFrame, key: str, value: Column
) -> DataFrame:
    """Add ``usual``: the key's median ``value`` in ``history_df`` within an hour of the same time of day."""
    nearby_hours = F.array(
        *(
            hour_of_day(F.col("hour_ms") + offset_ms)
            for offset_ms in (-HOUR_MS, 0, HOUR_MS)
        )
    )
    samples_df = history_df.withColumn("time_of_day", F.explode(nearby_hours))
    baseline_df = samples_df.groupBy(key, "time_of_day").agg(
        F.median(value).alias("usual")
    )
    return hourly_df.withColumn("time_of_day", hour_of_day(F.col("hour_ms"))).join(
        baseline_df, [key, "time_of_day"], "left"
    )
