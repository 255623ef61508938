"""Repair a lake by replaying events from its source feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions.times import hour_folder, to_epoch_ms
from cloakfeed.lake.inspection import distinct_databases
from cloakfeed.operators.envelopes import (
    POSITION_COLUMNS,
    decode,
    encode,
    event_payload,
    flat,
    replace_document,
)
from cloakfeed.operators.masking import mask_column
from cloakfeed.operators.skew import broadcast_if_small
from cloakfeed.service import Client
from cloakfeed.session import materialize
from cloakfeed.sinks.lake import Lake
from cloakfeed.sinks.staging import FILE_KEY
from cloakfeed.sources.lake import read_selected_files, extract_records

TOKEN_PREFIX = '{"token":"'


def repair(lake: Lake, events: DataFrame, client: Client) -> DataFrame:
    """Re-mask damaged records from their original events in the feed, and backfill missing changes.

    A record is damaged if its document is non-null and lacks the token prefix. It is ``repaired``, or
    ``blanked`` if the feed has no document at its position. A document from one of the lake's databases
    with no record at its position is ``inserted`` into the partition for the hour it was received.

    Only those records require a service call, and only files with a damaged record are rewritten. Returns
    every record in the repaired lake with its ``action``, which is ``kept`` for all other records.
    """
    if client.on_error != "fail":
        raise ValueError(
            "a repair would take a failed lookup for an absent document; use on_error='fail'"
        )
    lake.recover()
    is_damaged = ~F.coalesce(
        F.col("payload.after").startswith(TOKEN_PREFIX), F.lit(True)
    )
    index = materialize(
        extract_records(lake.files()).select(
            *FILE_KEY,
            *flat(*POSITION_COLUMNS, "db", "after_doc"),
            F.when(is_damaged, F.col("line")).alias("line")
        )
    )
    damaged = index.filter(F.col("line").isNotNull()).select(
        *FILE_KEY, *POSITION_COLUMNS, "line"
    )
    masked_events = materialize(
        mask_column(_find_events_to_replay(events, index), client).drop("lookup")
    )

    repaired = damaged.join(
        masked_events.select(*POSITION_COLUMNS, "after_doc"),
        list(POSITION_COLUMNS),
        "left",
    )
    inserted = masked_events.filter("is_lost").withColumn(
        "folder", hour_folder(to_epoch_ms(F.col("received_at")))
    )
    affected_files = damaged.select(*FILE_KEY).distinct()

    valid_lines = (
        extract_records(read_selected_files(lake.root, affected_files))
        .filter(~is_damaged)
        .select("folder", "line")
    )
    repaired_envelopes = replace_document(decode(repaired), F.col("after_doc"))
    repaired_lines = repaired_envelopes.select(
        "folder", encode(F.col("payload"), F.col("schema"))
    )
    inserted_lines = inserted.select("folder", encode(event_payload()))
    lake.write(
        valid_lines.union(repaired_lines).union(inserted_lines), replaces=affected_files
    )

    columns = ("folder", *POSITION_COLUMNS, "after_doc")
    return (
        index.filter(F.col("line").isNull())
        .select(*columns, F.lit("kept").alias("action"))
        .union(
            repaired.select(
                *columns,
                F.when(F.col("after_doc").isNull(), "blanked").otherwise("repaired")
            )
        )
        .union(inserted.select(*columns, F.lit("inserted")))
    )


def _find_events_to_replay(events: DataFrame, index: DataFrame) -> DataFrame:
    """Return the first delivered event for each position whose record is damaged or missing (``is_lost``).

    Positions are compared using a narrow projection. Full rows are then fetched only for the events that
    need to be replayed.
    """
    first_events = (
        events.filter(F.col("after_doc").isNotNull())
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(F.struct("event_id", "db")).alias("first"))
    )
    lake_positions = index.groupBy(*POSITION_COLUMNS).agg(
        (F.count("line") > 0).alias("has_damage")
    )
    is_missing = F.col("has_damage").isNull()
    to_replay = (
        first_events.join(lake_positions, list(POSITION_COLUMNS), "left")
        .filter(is_missing | F.col("has_damage"))
        .select("first.*", is_missing.alias("is_lost"))
        .join(
            distinct_databases(index).withColumn("is_kept_here", F.lit(True)),
            "db",
            "left",
        )
        .filter(~F.col("is_lost") | F.col("is_kept_here"))
    )
    return events.join(
        broadcast_if_small(to_replay.select("event_id", "is_lost")), "event_id"
    )
