"""Tests for the lake and batch table sinks: layout, file sizing, and exactly-once commits across crashes."""

import gzip
import json
import math
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cloakfeed.operators.envelopes import event_payload
from cloakfeed.sinks.lake import Lake
from cloakfeed.sinks.parts import RollingFileWriter
from cloakfeed.sinks.table import BatchTable
from cloakfeed.storage import Folder
from tests.support.awkward import make_event
from tests.support.brute_force import hour_folder
from tests.support.folders import crash_on_move, read_lake_lines, visible_files
from tests.support.tables import create_table_df


def generate_lines_df(spark, num_rows, folders=1):
    folder = F.concat(F.lit("x=1/y="), (F.col("id") % folders).cast("string"))
    return spark.range(0, num_rows, 1, 4).select(
        folder.alias("folder"), F.sha2(F.hex("id"), 512).alias("line")
    )


def test_writes_envelopes_as_gzip_json_lines_to_current_hour_partition(spark, tmp_path):
    events_df = create_table_df(
        spark, "change_events", [make_event(1, after_doc="é\n"), make_event(2)]
    )
    envelopes_df = events_df.withColumn("payload", event_payload())
    started_at = datetime.now(UTC)
    Lake(spark, tmp_path).write_envelopes(envelopes_df)
    ((path, content),) = visible_files(tmp_path).items()
    assert path.rpartition("/")[0] in {
        hour_folder(started_at),
        hour_folder(datetime.now(UTC)),
    } and path.endswith(".json.gz")
    documents = [
        json.loads(line)["payload"]["after"]
        for line in gzip.decompress(content).splitlines()
    ]
    assert documents == ["é\n", None]
    assert spark.read.json(str(tmp_path)).columns == [
        "payload",
        "schema",
        "year",
        "month",
        "day",
        "hour",
    ]


def test_files_use_max_compression_level(spark, tmp_path):
    words = F.concat_ws(" ", *(F.bin(F.xxhash64("id", F.lit(i))) for i in range(4)))
    Lake(spark, tmp_path).write(
        spark.range(0, 400, 1, 1).select(
            F.lit("a").alias("folder"), words.alias("line")
        )
    )
    (content,) = visible_files(tmp_path).values()
    level_6_size, level_9_size = (
        len(gzip.compress(gzip.decompress(content), level)) for level in (6, 9)
    )
    assert abs(len(content) - level_9_size) < abs(len(content) - level_6_size)


@pytest.mark.parametrize("regroup", [False, True])
def test_files_roll_near_target_size(spark, tmp_path, regroup):
    Lake(spark, tmp_path, file_bytes=50_000).write(
        generate_lines_df(spark, 20_000), regroup=regroup
    )
    sizes = sorted(map(len, visible_files(tmp_path).values()))
    assert (
        35_000 < sizes[len(sizes) // 2]
        and sizes[-1] < 60_000
        and len(sizes) < 1.5 * sum(sizes) / 50_000
    )
    assert (
        len(set(read_lake_lines(tmp_path))) == len(read_lake_lines(tmp_path)) == 20_000
    )


def test_splits_oversized_files_when_large_lines_are_clustered(spark, tmp_path):
    def high_entropy_text(num_hashes):
        seeds = F.sequence(F.col("id") * 10_000, F.col("id") * 10_000 + num_hashes - 1)
        return F.array_join(
            F.transform(seeds, lambda seed: F.sha2(F.hex(seed), 512)), ""
        )

    line = (
        F.when(F.col("id") == 3000, high_entropy_text(2000))
        .when(F.col("id") > 5800, high_entropy_text(40))
        .otherwise(F.hex("id"))
    )
    lines_df = spark.range(0, 6000, 1, 1).select(
        F.lit("hour=07").alias("folder"), line.alias("line")
    )
    Lake(spark, tmp_path, file_bytes=30_000).write(lines_df, regroup=False)
    for path, content in visible_files(tmp_path).items():
        assert path.startswith("hour=07/") and (
            len(content) <= 60_000 or gzip.decompress(content).count(b"\n") == 1
        )
    assert read_lake_lines(tmp_path) == sorted(row.line for row in lines_df.collect())
    sizes = list(map(len, visible_files(tmp_path).values()))
    assert sum(sizes) / len(sizes) > 30_000 / 4


def test_skewed_folder_of_identical_lines_is_split_across_tasks(spark, tmp_path):
    lines_df = spark.range(0, 40_000, 1, 8).select(
        F.when(F.col("id") % 100 == 0, "cold").otherwise("hot").alias("folder"),
        F.lit("copy").alias("line"),
    )
    Lake(spark, tmp_path, file_bytes=100).write(lines_df)
    folder_tasks = [path.split("-")[:2] for path in visible_files(tmp_path)]
    assert len({task for folder, task in folder_tasks if folder.startswith("hot")}) > 2
    assert (
        len({task for folder, task in folder_tasks if folder.startswith("cold")}) == 1
    )


def test_files_reach_target_size_when_adjacent_lines_compress_well(spark, tmp_path):
    lines_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "'a' AS folder", "sha2(hex(id div 40), 512) AS line"
    )
    Lake(spark, tmp_path, file_bytes=100_000).write(lines_df, regroup=False)
    _, *full_sizes = sorted(map(len, visible_files(tmp_path).values()))
    assert full_sizes and 100_000 <= full_sizes[0] <= full_sizes[-1] < 120_000


def test_files_are_sized_per_folder_when_tails_are_tree_merged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cloakfeed.sinks.staging._TASKS_PER_MERGE", 2)
    large_line = F.array_join(
        F.transform(
            F.sequence("id", F.col("id") + 600), lambda x: F.sha2(F.hex(x), 512)
        ),
        "",
    )
    large_df = spark.range(0, 60_000, 1000, 4).select(
        F.lit("large").alias("folder"), large_line.alias("line")
    )
    lines_df = large_df.union(generate_lines_df(spark, 4000))
    Lake(spark, tmp_path).write(lines_df)
    assert sorted(path.rpartition("/")[0] for path in visible_files(tmp_path)) == [
        *["large"] * 3,
        "x=1/y=0",
    ]
    assert read_lake_lines(tmp_path) == sorted(row.line for row in lines_df.collect())


def test_merges_large_tails_in_order_with_minimal_recompression(tmp_path, monkeypatch):
    target = Folder(tmp_path.as_uri())
    rng = random.Random(0)
    lines = [[rng.randbytes(64).hex() for _ in range(11_000)] for _ in range(6)]

    def build_tails(origin):
        batch = pa.RecordBatch.from_pylist(
            [
                dict(folder="a", window=0, origin=origin, line=line)
                for line in lines[origin]
            ]
        )
        return (
            tail.drop_columns("file_name")
            for tail in RollingFileWriter(target, 1 << 20, -math.inf).roll([batch])
        )

    tails = [tail for origin in range(6) for tail in build_tails(origin)]
    reopened_sizes = []
    original_open = gzip.open
    monkeypatch.setattr(
        gzip,
        "open",
        lambda member: reopened_sizes.append(len(member.getvalue()))
        or original_open(member),
    )
    (merged,) = RollingFileWriter(target, 1 << 20, math.inf).roll(tails)
    *full_files, _ = contents = [
        target.read(f"a/{name}") for name in merged["file_name"].to_pylist()
    ]
    assert gzip.decompress(b"".join(contents)).decode().split() == sum(lines, [])
    assert all(
        1 << 20 <= len(content) <= 5 << 18 and gzip.decompress(content).endswith(b"\n")
        for content in full_files
    )
    assert len(tails) == 6 and sum(reopened_sizes) < sum(map(len, contents)) / 10


def test_unusual_folder_names_round_trip(spark, tmp_path):
    folders = ["", "07", "a b/c=%41"]
    lines_df = spark.range(1).select(
        F.explode(F.lit(folders)).alias("folder"), F.lit("x").alias("line")
    )
    Lake(spark, tmp_path).write(lines_df)
    assert (
        sorted(row.folder for row in Lake(spark, tmp_path).read().collect()) == folders
    )


def test_named_write_is_idempotent(spark, tmp_path):
    for _ in range(2):
        Lake(spark, tmp_path).write(generate_lines_df(spark, 10), "night")
    assert Lake(spark, tmp_path).read().count() == 10


def test_many_files_are_published_by_tasks(spark, tmp_path):
    Lake(spark, tmp_path, file_bytes=2000).write(
        generate_lines_df(spark, 300, folders=3)
    )
    assert len(visible_files(tmp_path)) > 6 and len(read_lake_lines(tmp_path)) == 300


@pytest.mark.parametrize(
    ("target", "survivors", "seen"),
    [("_pending/", 0, 0), ("x=1/", 1, 10), ("_committed/", 0, 30)],
)
def test_write_is_exactly_once_after_crash_at_any_stage(
    spark, tmp_path, target, survivors, seen
):
    lake = Lake(spark, tmp_path)
    lines_df = generate_lines_df(spark, 30, folders=3)
    with crash_on_move(target, survivors):
        lake.write(lines_df, "night")
    assert len(read_lake_lines(tmp_path)) == seen
    assert lake.read().count() == lake.read().distinct().count() == (30 if seen else 0)
    lake.write(lines_df, "night")
    assert read_lake_lines(tmp_path) == sorted(row.line for row in lines_df.collect())


def test_table_skips_replayed_batches_and_compacts_as_it_grows(spark, tmp_path):
    def open_table():
        return BatchTable(
            spark,
            tmp_path,
            "key bigint, n bigint",
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        )

    assert open_table().read().count() == 0
    batch_df = spark.range(3).select(F.col("id").alias("key"), F.lit(1).alias("n"))
    committed = [
        open_table().add(batch_df, batch_id) for batch_id in (0, 1, 1, 2, 0, 3)
    ]
    assert committed == [True, True, False, True, False, True]
    merged_df = open_table().read()
    assert sorted(merged_df.collect()) == [(0, 4), (1, 4), (2, 4)]
    assert not any("batch-0-" in path for path in merged_df.inputFiles())


@pytest.mark.parametrize("merge", [None, lambda df: df.distinct()])
def test_compacts_small_batches_without_rewriting_large_base(
    spark, tmp_path, monkeypatch, merge
):
    monkeypatch.setattr("cloakfeed.sinks.table._BATCHES_PER_TIER", 3)
    table = BatchTable(spark, tmp_path, "id bigint", merge)
    table.add(spark.range(-100_000, 0), 0)
    for batch_id in range(1, 17):
        table.add(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert table.read().count() == 100_016 and any(
        "batch-0-" in path for path in table.read().inputFiles()
    )
    assert len(list(tmp_path.glob("batch-*"))) <= 8


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path):
    table = BatchTable(spark, tmp_path, "id bigint")
    table.add(spark.range(2), 0)
    with crash_on_move("_commits/"):
        table.replace(spark.range(5), 1)
    assert table.read().count() == 2
    table.replace(spark.range(5), 1)
    assert table.read().count() == 5


def test_move_is_idempotent_but_raises_on_missing_file(tmp_path):
    folder = Folder(tmp_path.as_uri())
    folder.write("a.gz", b"kept as it is")
    for _ in range(2):
        folder.move("a.gz", "deep/b.gz")
    assert (folder.files(), folder.read("deep/b.gz")) == (
        {"deep/b.gz": 13},
        b"kept as it is",
    )
    with pytest.raises(OSError):
        folder.move("a.gz", "elsewhere")


def test_compacts_small_batches_without_buffering(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 250)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = BatchTable(session, tmp_path, "id bigint")
    for batch_id in range(9):
        table.add(session.range(0, 500, 1, 1), batch_id)
    assert len(list(tmp_path.glob("batch-8-*/*.parquet"))) == 200
    assert sorted(row.id for row in table.read().collect()) == sorted([*range(500)] * 9)
