"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs_df, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input columns. Edge cases are handled as described in ``cloakfeed.llm``: null text is treated
as empty, so one such document is retained and packed as a single separator token; duplicate rows are reduced
to one; and an empty table produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakfeed.llm.corpus import unique_column_names, read_documents, materialize_table
from cloakfeed.llm.exact_dedup import drop_exact_duplicates
from cloakfeed.llm.near_dedup import drop_near_duplicates
from cloakfeed.llm.queries import build_packed_pieces, build_severity_model
from cloakfeed.llm.secret_scan import redact_secrets
from cloakfeed.llm.toxicity import drop_toxic
from cloakfeed.sources.tables import repartition_if_small


def remove_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Train a severity model on the labels in ``sf_dir`` and drop the documents it classifies as toxic."""
    docs_df = repartition_if_small(docs_df)
    return drop_toxic(docs_df, build_severity_model(docs_df, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the longest text, breaking ties by lowest ID."""
    return drop_exact_duplicates(docs_df)


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(repartition_if_small(docs_df))


def remove_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples. Keep all rows and update ``n_chars`` for redacted text."""
    (original_length_col,) = unique_column_names(docs_df, "original")
    redacted_df = redact_secrets(
        docs_df.withColumn(original_length_col, F.length("text"))
    )
    if "n_chars" in docs_df.columns:
        length = F.when(
            F.length("text") != F.col(original_length_col), F.length("text")
        ).otherwise(F.col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", length)
    return redacted_df.drop(original_length_col)


def pack_documents(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack similar documents together. Return one row per document piece, with its token IDs."""
    return build_packed_pieces(repartition_if_small(docs_df))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs_df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs_df = materialize_table(stage(spark, docs_df, sf_dir), name)
    return docs_df
