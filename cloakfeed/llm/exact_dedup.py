"""Exact deduplication that uses only built-in Spark functions and is safe against hash collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakfeed.llm.corpus import document_key, unique_column_names, text_or_empty
from cloakfeed.operators.skew import compute_salt
from cloakfeed.session import materialize


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def mark_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``content_digest`` to every row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts
    form one group. The longest original text in each group is kept, with ties broken by the lowest id.
    Identical rows each count towards ``group_size``, and exactly one row per group is marked ``kept``.
    """
    marked, result_col = _with_dedup_result(docs, salts, digest)
    fields = marked.schema[result_col].dataType.names
    return marked.withColumns(
        {field: F.col(result_col)[field] for field in fields}
    ).drop(result_col)


def drop_exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with only the input columns."""
    marked, result_col = _with_dedup_result(docs, salts, _sha256)
    return marked.filter(F.col(result_col)["kept"]).drop(result_col)


def _with_dedup_result(
    docs: DataFrame, salts: int, digest_fn: Callable[[Column], Column]
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column holding each row's deduplication result, and that column's name."""
    temp_cols = unique_column_names(
        docs, "content", "digest", "claim", "lane", "winner", "size", "verdict"
    )
    (
        content_col,
        digest_col,
        sort_key_col,
        join_salt_col,
        min_sort_key_col,
        size_col,
        result_col,
    ) = temp_cols
    keyed_docs = docs.withColumn(
        content_col, F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", "")
    ).withColumns(
        {
            digest_col: digest_fn(F.col(content_col)),
            sort_key_col: F.struct(
                -F.length(text_or_empty()), document_key(), "doc_id"
            ),
            join_salt_col: compute_salt(docs, "doc_id"),
        }
    )
    groups = _aggregate_by_content(
        keyed_docs.select(digest_col, content_col, sort_key_col, join_salt_col).toDF(
            "digest", "content", "claim", "lane"
        ),
        salts,
    )

    # Rows are already grouped by full content, so the digest can replace it in the join key unless digests collide.
    join_keys = [digest_col]
    lookup = materialize(groups.drop("content"))
    if not lookup.groupBy("digest").count().filter(F.col("count") > 1).isEmpty():
        join_keys = [digest_col, content_col]
        lookup = groups
    salted_lookup = lookup.withColumn("lanes", F.explode("lanes")).toDF(
        *join_keys, min_sort_key_col, size_col, join_salt_col
    )

    is_first_in_bucket = (
        F.row_number().over(
            Window.partitionBy(*join_keys, join_salt_col).orderBy(sort_key_col)
        )
        == 1
    )
    result = F.struct(
        F.col(min_sort_key_col)["doc_id"].alias("keep_id"),
        F.col(size_col).alias("group_size"),
        (is_first_in_bucket & (F.col(sort_key_col) == F.col(min_sort_key_col))).alias(
            "kept"
        ),
        F.col(digest_col).alias("content_digest"),
    )
    return (
        keyed_docs.join(salted_lookup, [*join_keys, join_salt_col])
        .withColumn(result_col, result)
        .drop(*temp_cols[:-1]),
        result_col,
    )


def _aggregate_by_content(keyed_docs: DataFrame, salts: int) -> DataFrame:
    """Return one row per content with its minimum sort key (``claim``), ``size`` and join salts (``lanes``).

    All rows in a task share an aggregation salt, so partial aggregation leaves one row per task and content.
    These are merged across up to ``salts`` tasks, so the final aggregation sees at most ``salts`` rows per
    content. The content is part of the grouping key in all three steps.
    """
    salted_groups = (
        keyed_docs.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "content", "salt")
        .agg(
            F.min("claim").alias("claim"),
            F.count("*").alias("size"),
            F.collect_set("lane").alias("lanes"),
        )
    )
    return salted_groups.groupBy("digest", "content").agg(
        F.min("claim").alias("claim"),
        F.sum("size").alias("size"),
        F.array_distinct(F.flatten(F.collect_list("lanes"))).alias("lanes"),
    )
