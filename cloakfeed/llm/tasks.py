"""Helpers for running vectorized code in Spark's Python workers with bounded memory."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cloakfeed.llm.arrays import (
    as_list,
    byte_lengths,
    sizes_to_offsets,
    run_bounds,
    batch_slices,
)
from cloakfeed.llm.corpus import unique_column_names

_BATCH_SLICE_BYTES = 2 << 20
_MAX_CACHE_KEY_LENGTH = 64


def with_computed_columns(
    df: DataFrame, compute: Callable[..., dict], schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``input_cols`` as Arrow arrays.

    Only ``input_cols`` leave the JVM. The first must be a string or binary column without nulls; ``compute``
    receives about 2 MB of it per call, regardless of Spark's batch size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(
                compute(*(column[row_slice] for column in columns)), arrow_schema
            )
            for row_slice in batch_slices(byte_lengths(columns[0]), _BATCH_SLICE_BYTES)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    (result_col,) = unique_column_names(df, "computed")
    # explode() blocks predicate pushdown, so filtering on the new columns cannot evaluate the UDF twice.
    with_result = df.withColumn(
        result_col, F.explode(F.array(compute_udf(*input_cols)))
    )
    return with_result.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_groups(
    df: DataFrame,
    key: str,
    payload: str,
    target_bytes: int,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Group by the numeric ``key`` and apply ``func`` to batches of whole groups with about ``target_bytes`` of ``payload``.

    Intended for many small groups, where the overhead of one call per group would dominate. The caller
    must bound the size of each group.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for parts in _batch_complete_groups(batches, key, payload, target_bytes):
            yield pa.RecordBatch.from_pydict(
                func(pa.concat_batches(parts)), arrow_schema
            )

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _batch_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str, payload: str, target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer = []
    remaining_bytes = target_bytes
    last_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        offsets = sizes_to_offsets(byte_lengths(batch[payload]))
        group_starts = run_bounds(keys)[int(keys[0] == last_key) : -1]
        group_offsets, cursor = offsets[group_starts], 0
        while (
            group_idx := np.searchsorted(
                group_offsets, offsets[cursor] + remaining_bytes
            )
        ) < len(group_starts):
            yield [*buffer, batch[cursor : group_starts[group_idx]]]
            buffer = []
            remaining_bytes = target_bytes
            cursor = group_starts[group_idx]
        buffer.append(batch[cursor:])
        remaining_bytes = remaining_bytes - (offsets[-1] - offsets[cursor])
        last_key = keys[-1]
    if buffer:
        yield buffer


class WorkerSingleton:
    """Lazily builds one instance per Python worker and reuses it, including its state, across tasks.

    ``arguments`` are broadcast, so they must be plain data of bounded size, such as a vocabulary.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class MemoCache:
    """Memoizes the batch function ``compute`` for up to ``capacity`` short string keys.

    When the cache is full, the newest entries are evicted, since frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[list], Iterable], capacity: int = 600_000):
        self._compute, self._capacity = compute, capacity
        self._known: dict[Hashable, Any] = {}

    def __call__(self, keys: list) -> list:
        cache = self._known
        values = list(map(cache.get, keys))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        new_keys = list({keys[index] for index in miss_indices})
        computed = dict(zip(new_keys, self._compute(new_keys), strict=True))
        for index in miss_indices:
            values[index] = computed[keys[index]]
        if len(cache) > self._capacity:
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        cache.update(
            entry
            for entry in computed.items()
            if len(entry[0]) <= _MAX_CACHE_KEY_LENGTH
        )
        return values


class ArrayMemoCache:
    """A ``MemoCache`` for large Arrow arrays of distinct strings that creates no Python objects for cache hits."""

    def __init__(
        self,
        compute: Callable[[list], list],
        value_type: pa.DataType,
        capacity: int = 800_000,
    ):
        self._compute, self._capacity = compute, capacity
        self._known = pa.record_batch(
            {"key": pa.array([], pa.string()), "value": pa.array([], value_type)}
        )

    def __call__(self, keys: pa.Array) -> pa.Array:
        cache, keys = self._known, keys.cast(pa.string())
        # Look up the cached keys in the requested keys, so the hash table is built on the smaller side.
        positions = pc.index_in(cache["key"], keys)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(keys)), hit_indices)
        new_keys = keys.take(miss_indices)
        new_entries = pa.record_batch(
            {"key": new_keys, "value": self._compute(as_list(new_keys))},
            schema=cache.schema,
        )

        retained = (
            cache[: self._capacity * 3 // 4] if len(cache) > self._capacity else cache
        )
        self._known = pa.concat_batches(
            [
                retained,
                new_entries.filter(byte_lengths(new_keys) <= _MAX_CACHE_KEY_LENGTH),
            ]
        )
        values = pa.concat_arrays(
            [cache["value"].filter(positions.is_valid()), new_entries["value"]]
        )
        return values.take(np.argsort(np.concatenate((hit_indices, miss_indices))))
