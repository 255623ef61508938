"""Helpers for Spark sessions, shared storage for intermediate results, and DataFrame execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing Python call sites slows down query planning for every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let streaming queries share the session's Python workers and generated code, and keep that code cached.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_ARROW_BATCH_BYTES = 2 << 20
# Spark's default for spark.shuffle.sort.bypassMergeThreshold.
MAX_STREAMED_PARTITIONS = 200


def build_session(
    app_name: str, master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cloakfeed-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that executor loss cannot change its contents."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions within the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def set_default_conf(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a session config value unless it has already been set explicitly."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def temporary_conf(
    spark: SparkSession, overrides: dict[str, str | int]
) -> Iterator[None]:
    """Apply session config ``overrides`` within the block and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the default 64 MB Arrow batch limit: workers use several times that memory and retain it when idle."""
    set_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_capped_shuffle_partitions(spark: SparkSession) -> int:
    """Return ``get_shuffle_partitions`` capped at Spark's default bypass merge threshold.

    Above it, a map task buffers all of its input uncompressed, which can be many times its size on disk.
    """
    return min(get_shuffle_partitions(spark), MAX_STREAMED_PARTITIONS)


def for_each_partition(df: DataFrame, func: Callable[[Iterator[tuple]], None]) -> None:
    """Apply ``func`` to each partition like ``foreachPartition``, passing rows through Arrow as plain tuples."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        yield from ()

    limit_arrow_batches(df.sparkSession)
    force_evaluation(df.mapInArrow(process_partition, "unused int"))


def force_evaluation(df: DataFrame) -> None:
    """Fully evaluate ``df`` to trigger its side effects."""
    df.write.format("noop").mode("append").save()
