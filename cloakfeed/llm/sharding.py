"""Balance shards with longest-processing-time (LPT) scheduling, keeping each group within one shard."""

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakfeed.operators.skew import (
    salted_join,
    running_sum,
    slice_by_range,
    with_ordered,
)
from cloakfeed.session import materialize

_PLAN_SCHEMA = pa.schema(
    {
        "weight": pa.int64(),
        "takers": pa.list_(pa.int32()),
        "last_turns": pa.list_(pa.int64()),
    }
)


def assign_shards(
    docs: DataFrame, group_key: Column, size: Column, num_shards: int
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within a shard, ordered by group and then ``doc_id``.

    Rows with the same ``group_key`` share a shard. Null keys form one group, and a null ``size`` counts as 0.
    Groups are assigned largest first to the least-loaded shard, with ties going to the lowest shard id, so
    loads differ by at most the size of the largest group. Duplicate rows each get a slot. All columns of
    ``docs`` are shuffled, so pass only those that are needed.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row = F.struct("*").dropFields("shard", "slot")
    keyed_rows = materialize(
        docs.select(
            row.alias("row"),
            F.struct(group_key.alias("of")).alias("group"),
            size.alias("size"),
        )
    )
    groups = keyed_rows.groupBy("group").agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("weight")
    )
    assigned = salted_join(
        keyed_rows,
        _assign_groups_to_shards(groups, num_shards),
        "group",
        ["row.doc_id"],
    )
    order_cols = ["group", "row.doc_id"]
    numbered = with_ordered(
        slice_by_range(assigned, ["shard"], order_cols),
        order_cols,
        number=running_sum(F.lit(1)),
    )
    return numbered.select("row.*", "shard", (F.col("number") - 1).alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    partitioned = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return the shard assignment for each group.

    Groups of equal weight are interchangeable, so the heap needs only a weight histogram to decide how many
    each shard receives. Each group then looks up its shard by its row number within that weight. A corpus
    of ``n`` bytes has at most ``sqrt(2 * n)`` distinct weights, and the histogram is streamed.
    """

    def plan_allocations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            quotas = [
                allocate_to_least_loaded(loads, *pair)
                for pair in zip(batch["weight"].to_pylist(), batch["count"].to_pylist())
            ]
            shard_ids = [list(quota) for quota in quotas]
            upper_bounds = [list(accumulate(quota.values())) for quota in quotas]
            yield pa.record_batch(
                [batch["weight"], shard_ids, upper_bounds], _PLAN_SCHEMA
            )

    sliced = slice_by_range(groups, ["weight"], ["group"])
    histogram = (
        sliced.groupBy("weight")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("weight"))
    )
    allocation_plan = histogram.mapInArrow(
        plan_allocations, "weight long, takers array<int>, last_turns array<long>"
    )
    numbered = with_ordered(sliced, ["group"], turn=running_sum(F.lit(1))).select(
        "group", "weight", "turn"
    )
    shard_id = F.get(
        "takers",
        F.size(F.filter("last_turns", lambda upper_bound: upper_bound < F.col("turn"))),
    )
    return salted_join(numbered, allocation_plan, "weight", ["group"]).select(
        "group", shard_id.alias("shard")
    )


def allocate_to_least_loaded(
    loads: list[tuple[int, int]], weight: int, num_groups: int
) -> Counter[int]:
    """Allocate ``num_groups`` groups of equal ``weight`` to the least-loaded shards and return the count per shard.

    ``loads`` is a min-heap of (load, shard), updated in place. When groups outnumber shards, each shard
    first receives in bulk as many as fit under the common target load (water-filling).
    """
    allocation: Counter[int] = Counter()
    if weight <= 0:
        allocation[loads[0][1]] = num_groups
    elif num_groups > len(loads):
        loads.sort()
        totals = accumulate(load for load, _ in loads)
        target_load = min(
            (total + weight * num_groups) // num_shards
            for num_shards, total in enumerate(totals, start=1)
        )
        allocation.update(
            {
                shard: (target_load - load) // weight
                for load, shard in loads
                if load + weight <= target_load
            }
        )
        loads[:] = sorted(
            (load + allocation[shard] * weight, shard) for load, shard in loads
        )
    for _ in range(num_groups - allocation.total()):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + weight, shard))
        allocation[shard] += 1
    return allocation
