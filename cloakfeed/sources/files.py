"""Shared options and helpers for the file readers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakfeed.session import set_default_conf
from cloakfeed.storage import Folder

# Skip checksum file lookups for local files, because Hadoop cannot perform them for names containing a colon.
RAW_SCAN_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# For batch reads: disable globbing so that brackets and asterisks in paths are treated literally.
EXACT_PATH_OPTIONS = {**RAW_SCAN_OPTIONS, "__globPaths__": "false"}

# Approximate bytes of envelope data that a task can process in the time it takes to open a file.
_MOUNTED_OPEN_COST = 32 << 10
_REMOTE_OPEN_COST = 256 << 10


def relative_file_path(root: Folder) -> Column:
    """Return the URL-decoded path of each scanned row's source file, relative to ``root``."""
    encoded_path = F.regexp_replace("_metadata.file_path", r"^\w+:(//[^/]*)?", "")
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(absolute_path, F.lit(len(root.path) + 2))


def configure_small_file_scan(spark: SparkSession, root: Folder) -> None:
    """Tune listing parallelism and file open cost for scans of many small files.

    By default, Spark launches a task per path to list and per 32 files to read, however small they are.
    It also assigns the largest files first. If the open cost is too high, every task gets the same number of
    files and the first task gets most of the bytes.
    """
    cores = spark.sparkContext.defaultParallelism
    set_default_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )
    open_cost = (
        _MOUNTED_OPEN_COST if root.uri.startswith("file:") else _REMOTE_OPEN_COST
    )
    set_default_conf(spark, "spark.sql.files.openCostInBytes", open_cost)


def list_existing_uris(root: Folder, paths_df: DataFrame) -> list[str]:
    """Return URIs for the relative paths in the single-column ``paths_df``, skipping any that do not exist.

    A scan of these URIs lists and opens no other files. Spark holds a scan's file names on the driver anyway.
    """

    @F.arrow_udf("boolean")
    def exists(rel_paths: pa.Array) -> pa.Array:
        return pa.array(map(root.exists, rel_paths.to_pylist()), pa.bool_())

    existing_paths = (
        paths_df.toDF("path").distinct().filter(exists("path")).toArrow()["path"]
    )
    return [root.uri_of(path) for path in sorted(existing_paths.to_pylist())]
