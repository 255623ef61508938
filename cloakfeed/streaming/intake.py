"""Ingest raw lines from a watched directory, for replay and for inspecting what producers sent."""

from pyspark.sql import DataFrame, SparkSession

from cloakfeed.streaming.job import StreamJob


class IngestionJob(StreamJob):
    """Appends every line from ``watch_lines`` to the ``lines`` table exactly once, including invalid lines."""

    def __init__(self, spark: SparkSession, progress_dir: str):
        super().__init__(spark, progress_dir)
        self.lines = self.table("lines", "file_path string, line string")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.add(batch_df, batch_id)
