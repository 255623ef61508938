"""Reassemble source transactions and group them for parallel replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakfeed.operators.components import find_component_roots
from cloakfeed.operators.skew import SLICE_COLUMN, slice_by_value, with_group_stats


def transaction_members(events_df: DataFrame) -> DataFrame:
    """Deduplicate events by transaction and position, keeping the delivery with the lowest event ID."""
    return (
        events_df.filter(F.col("txn.id").isNotNull() & (F.col("txn.total_order") >= 1))
        .groupBy(
            F.col("txn.id").alias("txn_id"),
            F.col("txn.total_order").alias("total_order"),
        )
        .agg(F.min(F.struct("event_id", "db", "coll", "source_ts_ms")).alias("member"))
        .select("txn_id", "total_order", "member.*")
    )


def assemble(events_df: DataFrame) -> DataFrame:
    """Return one row per transaction with its ordered event IDs, flagging gaps before the last event seen.

    Large transactions are sorted in slices across tasks, and only the sorted ID arrays are concatenated.
    If a transaction is too large for one row, use ``transaction_members`` to get the same IDs as rows.
    """

    def collect_sorted(sort_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(sort_col, value_col)))[value_col]

    slices_df = (
        slice_by_value(transaction_members(events_df), ["txn_id"], "total_order")
        .groupBy("txn_id", f"{SLICE_COLUMN}.number")
        .agg(
            collect_sorted("total_order", "event_id").alias("event_ids"),
            F.max("total_order").alias("highest_order"),
            F.collect_set(F.struct("db", "coll")).alias("collections"),
            F.min("source_ts_ms").alias("first_source_ms"),
        )
    )
    member_count = F.sum(F.size("event_ids"))
    return slices_df.groupBy("txn_id").agg(
        member_count.alias("members"),
        F.flatten(collect_sorted("number", "event_ids")).alias("event_ids"),
        F.max("highest_order").alias("highest_order"),
        (member_count < F.max("highest_order")).alias("has_gap"),
        F.size(F.array_distinct(F.flatten(F.collect_set("collections"))))
        .cast("long")
        .alias("collections"),
        F.min("first_source_ms").alias("first_source_ms"),
    )


def assign_replay_groups(events_df: DataFrame) -> DataFrame:
    """Assign each transaction to a replay group: a connected component linked by shared documents.

    The group ID is its lowest transaction ID. Groups share no documents, so they can be replayed in
    parallel. Edges link only to each document's lowest transaction ID, which avoids an all-pairs join.
    """
    txn_docs_df = events_df.select(F.col("txn.id").alias("txn_id"), "doc_id").filter(
        F.col("txn_id").isNotNull()
    )
    distinct_pairs_df = txn_docs_df.filter(F.col("doc_id").isNotNull()).distinct()
    edges_df = with_group_stats(
        distinct_pairs_df, ["doc_id"], ["txn_id"], F.min("txn_id").alias("low")
    )
    roots_df = find_component_roots(
        edges_df.filter(F.col("txn_id") != F.col("low")).select(
            F.col("txn_id").alias("high"), "low"
        )
    )
    groups_df = (
        txn_docs_df.select("txn_id", F.col("txn_id").alias("group_id"))
        .union(roots_df)
        .groupBy("txn_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    return with_group_stats(
        groups_df, ["group_id"], ["txn_id"], F.count("*").alias("group_size")
    )
