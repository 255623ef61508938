"""Test shard loads against a sequential greedy scheduler that assigns the largest groups first."""

import heapq
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cloakfeed.llm import queries
from cloakfeed.llm.sharding import assign_shards, allocate_to_least_loaded, write_shards
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, documents
from tests.support.tables import collect_rows


def expected_shard_loads(weights: list[int], num_shards: int) -> dict[int, int]:
    loads = [(0, shard) for shard in range(num_shards)]
    for weight in sorted(weights, reverse=True):
        heapq.heapreplace(loads, (loads[0][0] + weight, loads[0][1]))
    return {shard: load for load, shard in loads if load}


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(0, 500), st.integers(1, 200)), st.integers(1, 9))
def test_bulk_allocation_by_weight_matches_sequential_allocation(counts, num_shards):
    loads = [(0, shard) for shard in range(num_shards)]
    for weight in sorted(counts, reverse=True):
        assert (
            allocate_to_least_loaded(loads, weight, counts[weight]).total()
            == counts[weight]
        )
    assert {shard: load for load, shard in loads if load} == expected_shard_loads(
        list(Counter(counts).elements()), num_shards
    )


def test_query_shard_loads_match_greedy_schedule(spark, corpus):
    data_dir, rows = corpus
    assignments = collect_rows(queries.balanced_shards(spark, data_dir))
    expected_docs = Counter(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in rows
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in assignments)
        == expected_docs
    )

    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in assignments:
        loads[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_group[row["size"], row["text_crc32"]].add(row["shard"])
    text_counts = Counter(text for _, text in rows)
    assert loads == expected_shard_loads(
        [count * (len(text.encode()) + 16) for text, count in text_counts.items()], 40
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())


def test_skewed_null_group_is_written_to_one_shard_in_slot_order(spark, tmp_path):
    rows = [
        (doc_id, "x" * (doc_id % 7) or None, f"s{doc_id % 50}" if doc_id % 3 else None)
        for doc_id in range(900)
    ]
    assigned_df = assign_shards(
        documents(spark, rows, COLLIDING_COLUMN_NAMES),
        F.col("source"),
        F.length("text"),
        4,
    )
    write_shards(assigned_df, f"{tmp_path}/shards")
    part_files = sorted((tmp_path / "shards/shard=0").glob("part-*"))
    written_rows = [
        row
        for part_file in part_files
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]
    assert [(row["slot"], row["doc_id"]) for row in written_rows] == list(
        enumerate(range(0, 900, 3))
    )
    assert {(row["group"], row["size"], row["a.b"]) for row in written_rows} == {
        ("group", "size", "a.b")
    }
