"""Tests that the skew-handling operators match plain window functions and split hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cloakfeed.operators import skew
from cloakfeed.operators.masking import mask_column_in_order
from cloakfeed.operators.transactions import assemble, assign_replay_groups
from cloakfeed.service import Client, TokenStandIn
from cloakfeed.service.stand_in import RECORDED_REPLIES, with_recorded_replies
from tests.support.awkward import make_event
from tests.support.tables import assert_same_rows, create_table_df, collect_rows

NUM_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half of the keys and every seventh value are null."""
    row_id = F.col("id")
    value = F.when(row_id % 7 != 0, F.pmod(F.xxhash64(row_id), F.lit(50_000)) - 100)
    return spark.range(NUM_ROWS).select(
        F.when(row_id % 2 == 1, row_id % 301).alias("key"), "id", value.alias("value")
    )


@pytest.mark.parametrize("by_range", [True, False])
def test_sliced_measures_match_window_functions(rows, by_range):
    value = F.col("value")
    amount = F.coalesce("value", F.lit(0))
    sliced_df = (
        skew.slice_by_range(rows, ["key"], ["id"])
        if by_range
        else skew.slice_by_value(rows, ["key"], "id", 9)
    )
    assert (
        sliced_df.groupBy(skew.SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 4
    )
    actual_df = skew.with_ordered(
        sliced_df,
        ["id"],
        total=skew.running_sum(amount),
        peak=skew.running_max(value),
        whole=skew.group_sum(amount),
        before=skew.adjacent_value(value, ["id"], -1),
        after=skew.adjacent_value(value, ["id"], 1),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = rows.withColumns(
        {
            "total": F.sum(amount).over(window),
            "peak": F.max(value).over(window),
            "whole": F.sum(amount).over(Window.partitionBy("key")),
            "before": F.lag(value).over(window),
            "after": F.lead(value).over(window),
        }
    )
    assert_same_rows(actual_df.drop(skew.SLICE_COLUMN), collect_rows(expected_df))


def test_group_stats_are_joined_to_every_row_without_partition_skew(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    input_df = session.createDataFrame(rows.toArrow())
    joined_df = skew.with_group_stats(
        input_df, ["key"], ["id"], F.min("value").alias("least")
    )
    assert_same_rows(
        joined_df,
        collect_rows(
            rows.withColumn("least", F.min("value").over(Window.partitionBy("key")))
        ),
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < NUM_ROWS / 4
    )


def test_broadcasts_only_tables_within_size_limit(rows, monkeypatch, capsys):
    for max_bytes, is_hinted in ((1 << 20, True), (1000, False)):
        monkeypatch.setattr(skew, "_MAX_BROADCAST_BYTES", max_bytes)
        skew.broadcast_if_small(rows).explain("extended")
        assert ("broadcast" in capsys.readouterr().out) == is_hinted


def test_collects_only_reachable_replies_for_hot_event(spark):
    attempt = F.col("id").cast("int")
    replies_df = spark.range(1, 50_001).select(
        F.explode(F.lit([1, 2])).alias("event_id"), attempt.alias("attempt")
    )
    status = F.when(F.col("attempt") == 20_000, 400).otherwise(503)
    replies_df = replies_df.withColumns(
        {
            "status": status,
            "body": F.lit(""),
            "fault": F.lit(""),
            "latency_ms": F.lit(0),
        }
    )
    with_gap_df = replies_df.filter((F.col("event_id") == 1) | (F.col("attempt") != 4))
    events_df = with_recorded_replies(
        create_table_df(spark, "change_events", [make_event(1), make_event(2)]),
        with_gap_df,
    )
    assert sorted(events_df.select("event_id", F.size(RECORDED_REPLIES)).collect()) == [
        (1, 20_000),
        (2, 3),
    ]


def test_large_transaction_is_assembled_in_order(spark):
    positions = random.Random(11).sample(range(1, 100_000), 500)
    events = [
        make_event(-pos, coll=str(pos % 3), txn={"id": "long", "total_order": pos})
        for pos in positions
    ]
    (row,) = assemble(create_table_df(spark, "change_events", events)).collect()
    assert (row.event_ids, row.members, row.collections) == (
        [-pos for pos in sorted(positions)],
        500,
        3,
    )


def test_long_transaction_chain_forms_one_replay_group(spark):
    txn_ids = random.Random(9).sample([f"t{i:03}" for i in range(200)], 200)
    txn_doc_pairs = [
        (txn_id, pos + offset)
        for pos, txn_id in enumerate(txn_ids)
        for offset in (0, 1)
    ]
    events = [
        make_event(i, doc_id=doc_id, txn={"id": txn_id})
        for i, (txn_id, doc_id) in enumerate(txn_doc_pairs)
    ]
    groups_df = assign_replay_groups(create_table_df(spark, "change_events", events))
    assert_same_rows(
        groups_df,
        [
            {"txn_id": txn_id, "group_id": "t000", "group_size": 200}
            for txn_id in txn_ids
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, rows, how):
    skewed_df = rows.fillna(0, ["key"])
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        skew.salted_join(skewed_df, lookup_df, "key", ["id"], how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_sparse_line_numbers_produce_few_slices(spark, monkeypatch):
    slice_counts = []

    def with_ordered_spy(sliced_df, *args, **measures):
        slice_counts.append(sliced_df.select(skew.SLICE_COLUMN).distinct().count())
        return skew.with_ordered(sliced_df, *args, **measures)

    monkeypatch.setattr("cloakfeed.operators.masking.with_ordered", with_ordered_spy)
    lines_df = spark.range(1, 501).selectExpr(
        "1 AS file_id", "id * 1000000 AS line_no", "'text' AS after_doc", "id"
    )
    masked_df = mask_column_in_order(
        lines_df, Client(TokenStandIn()), "file_id", "line_no"
    )
    assert (
        masked_df.filter("emitted_no = id").count() == 500 and 1 < slice_counts[0] <= 8
    )
