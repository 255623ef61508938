"""Skew-resistant aggregations, joins and window calculations.

A regular window sends all rows for a key to one task, and a single document, shard, file or endpoint can
account for much of a feed. These operators compute the same results while splitting groups across tasks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cloakfeed.session import materialize, get_shuffle_partitions

# Identifies a row's slice within its group: a struct of the ``group`` key and the slice ``number``.
SLICE_COLUMN = "_slice"

_MAX_BROADCAST_BYTES = 32 << 20
_VALUE_SLICE_BITS = 13


def compute_salt(df: DataFrame, *salt_by: str | Column) -> Column:
    """Hash columns that vary within a key into a salt that spreads the key's rows across tasks."""
    return F.pmod(
        F.xxhash64(*salt_by), F.lit(4 * get_shuffle_partitions(df.sparkSession))
    )


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level ``aggregates`` to every row. Null is treated as a regular key.

    ``salt_by`` lists columns that vary within a group. Aggregates are replicated only to the salts
    present in each group, so small groups add no overhead and large ones spread across all tasks.
    Groups whose aggregates do not satisfy ``having`` are dropped.
    """
    salted_df = df.withColumns(
        {"_group": F.struct(*keys), "_salt": compute_salt(df, *salt_by)}
    )
    stats_df = salted_df.groupBy("_group").agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    salted_stats_df = (
        stats_df if having is None else stats_df.filter(having)
    ).withColumn("_salt", F.explode("_salt"))
    return salted_df.join(salted_stats_df, ["_group", "_salt"]).drop("_group", "_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup_df``, which must have at most one row per ``key``.

    Each lookup row is replicated only to the salts present for its join key. ``df`` is scanned twice.
    """
    salted_df = df.withColumn("_salt", compute_salt(df, *salt_by))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a join with a skewed table, broadcasting it if its measured size is small enough.

    Larger inputs are read directly from storage, which gives the plan shape that adaptive query
    execution (AQE) needs to split skewed join partitions.
    """
    materialized_df = materialize(df)
    size_bytes = (
        materialized_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return (
        F.broadcast(materialized_df)
        if size_bytes <= _MAX_BROADCAST_BYTES
        else materialized_df
    )


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` by ``keys`` and ``order_by`` into roughly equal slices, regardless of skew.

    Groups that no partition boundary splits get a null slice number and need no cross-slice handling. The
    rows are materialized because Spark resamples the boundaries each time it runs a range partitioning.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    ranges_df = materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    boundaries_df = materialize(
        ranges_df.groupBy("_range")
        .agg(F.min(F.struct(*keys)).alias("_cut"))
        .select("_cut")
        .distinct()
    )
    flagged_df = ranges_df.join(
        F.broadcast(boundaries_df), F.struct(*keys) == F.col("_cut"), "left"
    )
    return _with_slice_column(
        flagged_df, keys, F.when(F.col("_cut").isNotNull(), F.col("_range"))
    ).drop("_cut", "_range")


def slice_by_value(
    df: DataFrame, keys: Sequence[str], number: str, bits: int = _VALUE_SLICE_BITS
) -> DataFrame:
    """Assign slices of at most ``2**bits`` rows by the integer column ``number``, which is unique within ``keys``."""
    return _with_slice_column(df, keys, F.shiftright(number, bits))


def _with_slice_column(df: DataFrame, keys: Sequence[str], number: Column) -> DataFrame:
    return df.withColumn(
        SLICE_COLUMN, F.struct(F.struct(*keys).alias("group"), number.alias("number"))
    )


class WindowMeasure(NamedTuple):
    """A window calculation split into three stages.

    ``summary`` aggregates one slice of a group. ``carry`` derives the state each slice needs from the
    ordered slice summaries. ``finish`` computes each row's value from its own slice and that carried state.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _cumulative_frame(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def running_sum(value: Column) -> WindowMeasure:
    """Build a measure for the cumulative sum of ``value``, including the current row."""
    return WindowMeasure(
        F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            _cumulative_frame(slice_window, -1)
        ),
        lambda carry, row_window: F.sum(value).over(_cumulative_frame(row_window))
        + F.coalesce(carry, F.lit(0)),
    )


def running_max(value: Column) -> WindowMeasure:
    """Build a measure for the cumulative maximum of ``value``, including the current row."""
    return WindowMeasure(
        F.max(value),
        lambda summary, slice_window: F.max(summary).over(
            _cumulative_frame(slice_window, -1)
        ),
        lambda carry, row_window: F.greatest(
            F.max(value).over(_cumulative_frame(row_window)), carry
        ),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Build a measure for the sum of ``value`` over each row's entire group."""
    return WindowMeasure(
        F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            _cumulative_frame(slice_window, Window.unboundedFollowing)
        ),
        lambda carry, row_window: F.coalesce(
            carry,
            F.sum(value).over(_cumulative_frame(row_window, Window.unboundedFollowing)),
        ),
    )


def adjacent_value(
    value: Column, order_by: Sequence[str], offset: int
) -> WindowMeasure:
    """Build a measure for the lag (``offset`` -1) or lead (1) of ``value``, which is null at group boundaries."""
    value_struct = F.struct(value.alias("value"))
    boundary_agg = F.max_by if offset < 0 else F.min_by
    return WindowMeasure(
        boundary_agg(value_struct, F.struct(*order_by)),
        lambda summary, slice_window: F.lead(summary, offset).over(slice_window),
        lambda carry, row_window: F.coalesce(
            F.lead(value_struct, offset).over(row_window), carry
        )["value"],
    )


def with_ordered(
    sliced_df: DataFrame, order_by: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add ``measures`` computed per slice, equivalent to a window over each group ordered by ``order_by``.

    ``sliced_df`` must come from ``slice_by_range`` or ``slice_by_value`` and is scanned twice. The result
    stays partitioned by slice, so a subsequent call does not reshuffle its rows.
    """
    slice_window = Window.partitionBy(f"{SLICE_COLUMN}.group").orderBy(
        f"{SLICE_COLUMN}.number"
    )
    carry_df = (
        sliced_df.filter(F.col(f"{SLICE_COLUMN}.number").isNotNull())
        .groupBy(SLICE_COLUMN)
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .select(
            SLICE_COLUMN,
            F.count("*")
            .over(_cumulative_frame(slice_window, Window.unboundedFollowing))
            .alias("_slices"),
            *(
                measure.carry(F.col(name), slice_window).alias(f"_carried_{name}")
                for name, measure in measures.items()
            ),
        )
        .filter(F.col("_slices") > 1)
    )
    row_window = Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    return sliced_df.join(carry_df, SLICE_COLUMN, "left").select(
        *sliced_df.columns,
        *(
            measure.finish(F.col(f"_carried_{name}"), row_window).alias(name)
            for name, measure in measures.items()
        ),
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: dict[str, int],
    **sums: Column,
) -> DataFrame:
    """Compute exact percentiles of the non-null integers in ``value``, and the totals of ``sums``, per group.

    Uses the nearest-rank method: the p-th percentile of n values has rank ``ceil(p * n / 100)``. Rows are
    first counted per value, so only a histogram is shuffled and sorted.
    """
    histogram_df = df.groupBy(*keys, value.alias("_value")).agg(
        F.count(value).alias("_count"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    count = F.col("_count")
    sliced_df = slice_by_value(materialize(histogram_df), keys, "_value")
    ranked_df = with_ordered(
        sliced_df, ["_value"], _rank=running_sum(count), _total=group_sum(count)
    )
    return ranked_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.min(
                F.when(
                    F.col("_rank") * 100 >= F.col("_total") * percentile,
                    F.col("_value"),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
