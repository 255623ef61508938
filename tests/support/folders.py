"""Helpers to inspect directories without Spark, write test input files, and inject writer failures."""

import gzip
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cloakfeed.sources.tables import SCHEMAS
from cloakfeed.storage import Folder
from tests.support.brute_force import is_visible, parse_lake_file
from tests.support.tables import Tables


def visible_files(root: Path) -> dict[str, bytes]:
    paths = {
        path.relative_to(root).as_posix(): path
        for path in root.rglob("*")
        if path.is_file()
    }
    return {
        rel_path: path.read_bytes()
        for rel_path, path in paths.items()
        if is_visible(rel_path)
    }


def read_lake_lines(root: Path) -> list[str]:
    contents = visible_files(root).values()
    return sorted(
        line.decode()
        for content in contents
        for line in gzip.decompress(content).splitlines()
    )


def lake_records(root: Path) -> list[tuple[str, str]]:
    """Return sorted ``(folder, text)`` pairs for the records in all readable lake files."""
    files = visible_files(root).items()
    parsed_files = (
        (path.rpartition("/")[0], parse_lake_file(path, content) or ())
        for path, content in files
    )
    return sorted((folder, text) for folder, texts in parsed_files for text in texts)


def write_atomically(path: Path, content: bytes) -> None:
    """Write to a hidden temp file and rename it, as a producer should, so readers never see a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{uuid.uuid4().hex}")
    temp_path.write_bytes(content)
    temp_path.rename(path)


def write_landing_file(path: Path, *lines: str) -> None:
    content = "".join(line + "\n" for line in lines).encode()
    write_atomically(path, gzip.compress(content) if path.suffix == ".gz" else content)


def append_to_stream(
    spark: SparkSession, folder: Path, table: str, rows: list[dict]
) -> DataFrame:
    """Write ``rows`` as a new Parquet file under ``folder`` and return a streaming DataFrame over that folder."""
    batch_dir = folder / uuid.uuid4().hex
    batch_dir.mkdir(parents=True)
    Tables.write(batch_dir, {table: rows})
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        str(folder), recursiveFileLookup=True
    )


@contextmanager
def crash_on_move(target_prefix: str, survivors: int = 0) -> Iterator[None]:
    """Fail renames to ``target_prefix`` after the first ``survivors`` succeed, and assert that the block raises."""
    original_move = Folder.move
    move_counter = iter(range(10**6))

    def failing_move(folder: Folder, source: str, target: str) -> None:
        if target.startswith(target_prefix) and next(move_counter) >= survivors:
            raise RuntimeError("staged crash")
        original_move(folder, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(Folder, "move", failing_move)
        yield


def crash_after_writing(job, stream_df: DataFrame) -> None:
    """Crash the job after it fully writes its next micro-batch but before Spark commits it."""
    original_write = job.write

    def failing_write(batch_df: DataFrame, batch_id: int) -> None:
        original_write(batch_df, batch_id)
        raise RuntimeError("staged crash")

    job.write = failing_write
    with pytest.raises(Exception, match="staged crash"):
        job.drain(stream_df)
