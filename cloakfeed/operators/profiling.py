"""Profile document contents and change frequency in the typed change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions.columns import bind_once
from cloakfeed.functions.documents import (
    allow_duplicate_keys,
    extract_nested_types,
    shape,
)
from cloakfeed.functions.times import utc_date

# The local part and domain of an email address.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_DOMAIN_PATTERN = r"[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Anchor each match to the start of a word or the end of the previous match. This keeps the search
# linear on long runs of word characters, such as encoded attachments.
_EMAIL_PATTERN = (
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_EMAIL_DOMAIN_PATTERN}"
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_paths(events_df: DataFrame) -> DataFrame:
    """Count the occurrences of each path and JSON type per collection, and the events that contain them."""
    allow_duplicate_keys(events_df.sparkSession)
    path_types = extract_nested_types(F.col("shape"))

    def add_counts(paths: Column, occurrences: Column, event_count: Column) -> Column:
        return F.transform(
            paths,
            lambda entry: entry.withField("occurrences", occurrences).withField(
                "events", event_count
            ),
        )

    shape_count = F.col("count")
    zero = F.lit(0).cast("long")
    path_counts = bind_once(
        path_types,
        lambda paths: F.concat(
            add_counts(paths, shape_count, zero),
            add_counts(F.array_distinct(paths), zero, shape_count),
        ),
    )
    return (
        events_df.groupBy("db", "coll", shape(F.col("after_doc")).alias("shape"))
        .count()
        .select("db", "coll", F.inline(path_counts))
        .groupBy("db", "coll", "path", "json_type")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("events").alias("events"))
    )


def find_email_leaks(events_df: DataFrame) -> DataFrame:
    """Find email addresses in fields not covered by masking ``after``. Return counts, never the addresses."""
    unmasked_fields = F.create_map(
        *(F.lit("patch_doc"), F.col("patch_doc")),
        *(F.lit("filter_doc"), F.col("filter_doc")),
        *(F.lit("updated_fields"), F.col("update_description.updated_fields")),
    )
    matches = F.col("found")
    return (
        events_df.select(
            "event_id", "db", "coll", F.explode(unmasked_fields).alias("place", "text")
        )
        .filter(F.col("text").contains("@"))
        .withColumn("found", F.regexp_extract_all("text", F.lit(_EMAIL_PATTERN), 0))
        .filter(F.size(matches) > 0)
        .select(
            "event_id",
            "place",
            "db",
            "coll",
            F.size(matches).alias("matches"),
            F.size(
                F.array_distinct(F.transform(matches, lambda address: F.lower(address)))
            ).alias("addresses"),
        )
    )


def distinct_documents(events_df: DataFrame) -> DataFrame:
    """Estimate distinct changed documents per collection and day, per collection, and overall.

    A single scan builds daily HyperLogLog sketches, which are merged for the coarser grains.
    """
    daily_df = (
        events_df.filter(F.col("doc_id").isNotNull())
        .groupBy("db", "coll", utc_date(F.col("source_ts_ms")).alias("change_date"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("doc_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    grain = (
        F.when(F.grouping("db") == 1, "all")
        .when(F.grouping("change_date") == 1, "collection")
        .otherwise("day")
    )
    keys = ["db", "coll", "change_date"]
    return (
        daily_df.groupingSets([keys, keys[:2], []], *keys)
        .agg(
            grain.alias("grain"),
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("documents"),
        )
        .filter(F.col("events") > 0)
        .select("grain", *keys, "events", "documents")
    )


def find_hot_documents(events_df: DataFrame, min_fraction: float = 0.002) -> DataFrame:
    """Return documents that each account for at least ``min_fraction`` of service calls.

    Map-side aggregation means a hot document shuffles only one row per task. Counts are exact.
    """
    calls_df = events_df.filter(
        F.col("doc_id").isNotNull() & F.col("after_doc").isNotNull()
    )
    counts_df = calls_df.groupBy("doc_id").agg(F.count("*").alias("calls"))
    return counts_df.withColumn(
        "total_calls", counts_df.agg(F.sum("calls")).scalar()
    ).filter(
        F.col("calls")
        >= F.col("total_calls") * F.lit(min_fraction).cast("decimal(10,9)")
    )
