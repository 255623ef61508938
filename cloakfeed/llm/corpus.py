"""Shared Spark helpers for corpus operators: reading, keying and materializing documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakfeed.session import new_work_dir

_MAX_DOC_ID = 2**63 - 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all columns of the ``documents`` table in a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``labels`` table in a data folder, which holds ratings for a subset of the documents."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a struct key that identifies a document and sorts by ``doc_id``, even with null or duplicate ids."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64(text_or_empty()).alias("version"),
    )


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that are longer than any in ``df`` and so cannot collide with them."""
    return ["_" * max(map(len, df.columns)) + name for name in base_names]


def materialize_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in the shared work directory, so readers can prune columns."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
