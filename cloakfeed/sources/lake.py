"""Readers for a lake of gzipped JSON envelopes partitioned into hourly folders.

``read_lake`` reads the JSON Lines that this library writes. ``lake_files`` with ``unpack_files`` also
handles legacy lakes, where envelopes are concatenated without a delimiter and files may be corrupt;
Spark's JSON reader would silently return only the first record of such a file. Both see committed
writes atomically, even if the writer stopped partway through moving the files.
"""

import codecs
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakfeed.functions.exact_json import may_be_truncated, parse_json_value
from cloakfeed.functions.screening import LineValidator
from cloakfeed.functions.text import is_visible
from cloakfeed.operators.envelopes import parse_payloads
from cloakfeed.session import limit_arrow_batches, create_empty_df
from cloakfeed.sinks.staging import FILE_KEY, pending_writes
from cloakfeed.sources.files import (
    EXACT_PATH_OPTIONS,
    list_existing_uris,
    configure_small_file_scan,
    relative_file_path,
)
from cloakfeed.storage import Folder

_GZIP_MAGIC = b"\x1f\x8b"
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_BLOCK_BYTES = 1 << 20
_CHUNK_MAX_CHARS = 2 << 20
_CHUNK_MAX_LINES = 100_000
_MAX_BUFFERED_BYTES = 24 << 20
_LINES_SCHEMA = "folder string, file_name string, file_bytes bigint, line string"
_FILES_SCHEMA = "folder string, file_name string, file_bytes bigint, modified_ms bigint, content binary"

type _Split = Callable[[bytes], Iterator[str]]


class _ValidatedBatch(NamedTuple):
    """A batch of output rows, plus the source files that could not be split into valid envelopes."""

    rows: pa.Table
    failed_files: pa.Table


def read_lake(spark: SparkSession, path: str, subfolder: str = "") -> DataFrame:
    """Read each ``line`` with its ``folder``, ``file_name`` and ``file_bytes``. A missing lake reads as empty.

    If ``subfolder`` is given, only that subfolder is read and ``folder`` is relative to it.
    """

    def scan(root: Folder) -> DataFrame:
        if not root.exists(subfolder):
            return create_empty_df(spark, _LINES_SCHEMA)
        lines_df = spark.read.options(**EXACT_PATH_OPTIONS).text(
            root.uri_of(subfolder), pathGlobFilter="*.json.gz"
        )
        return _select_visible_files(
            lines_df,
            root,
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("value").alias("line"),
        )

    lines_df = _read_committed(spark, Folder.at(spark, path), scan)
    return (
        lines_df.withColumn("folder", F.substr("folder", F.lit(len(subfolder) + 2)))
        if subfolder
        else lines_df
    )


def lake_files(
    spark: SparkSession, path: str, hour_range: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Read ``folder``, ``file_name``, ``file_bytes``, ``modified_ms`` and ``content`` of visible, non-empty files.

    If ``hour_range`` is given, only the hourly partitions in ``[start, end)`` are listed.
    """
    folders = list(hour_folders(*hour_range)) if hour_range else [""]

    def scan(root: Folder) -> DataFrame:
        return _read_binary_files(
            spark,
            root,
            [root.uri_of(folder) for folder in folders if root.exists(folder)],
        )

    return _read_committed(spark, Folder.at(spark, path), scan)


def read_selected_files(root: Folder, files_df: DataFrame) -> DataFrame:
    """Like ``lake_files``, but list and read only the ``folder`` and ``file_name`` pairs in ``files_df``."""
    return _read_binary_files(
        files_df.sparkSession,
        root,
        list_existing_uris(root, files_df.select(file_path())),
    )


def file_path() -> Column:
    """Return each row's file path relative to the lake root."""
    return F.concat_ws("/", F.nullif("folder", F.lit("")), "file_name").alias("path")


def hour_folders(start: datetime, end: datetime) -> Iterator[str]:
    """Yield hourly partition paths from the hour containing ``start`` up to, but excluding, ``end``."""
    hour = start.replace(minute=0, second=0, microsecond=0)
    while hour < end:
        yield f"{hour:year=%Y/month=%m/day=%d/hour=%H}"
        hour += timedelta(hours=1)


def unpack_files(files_df: DataFrame) -> DataFrame:
    """Explode visible files into one row per record: the file metadata, ``record_no``, ``line`` and ``payload``.

    Validation is all-or-nothing per file. A file must consist of complete gzip members whose concatenated text
    contains only valid envelopes; otherwise it yields one row with ``is_damaged`` set. A valid file with no records
    also yields one row. Both have a null ``record_no``. Tasks buffer only a bounded amount of decompressed text.
    """
    limit_arrow_batches(files_df.sparkSession)
    visible_df = files_df.filter(is_visible(F.col("file_name")))
    record_schema = StructType.fromDDL(
        "is_damaged boolean, record_no int, line string, payload string"
    )
    return parse_payloads(
        visible_df.mapInArrow(
            _unpack_batches,
            StructType(visible_df.drop("content").schema.fields + record_schema.fields),
        )
    )


def extract_records(files_df: DataFrame) -> DataFrame:
    """Return the records of all valid files; see ``unpack_files``."""
    return (
        unpack_files(files_df).filter(F.col("record_no").isNotNull()).drop("is_damaged")
    )


def split_by_parsing(content: bytes) -> Iterator[str]:
    """Yield each JSON value in a file as one line. For a corrupt file, the last line is not a valid envelope."""
    blocks = _decompress_text_blocks(content)
    text = ""
    end = 0
    while True:
        start = _WHITESPACE_PATTERN.match(text, end).end()
        try:
            _, end = parse_json_value(text, start)
        except ValueError as error:
            # Double the buffer before each retry so that parsing a long value takes linear time.
            num_blocks = (
                1 + (len(text) - start) // _BLOCK_BYTES
                if may_be_truncated(error)
                else 0
            )
            if not (next_text := "".join(islice(blocks, num_blocks))):
                break
            text, end = text[start:] + next_text, 0
        else:
            yield text[start:end].replace("\n", " ").replace("\r", " ")
    if start < len(text):
        yield ""


def _split_at_record_boundaries(content: bytes) -> Iterator[str]:
    """Split records heuristically, without parsing: they usually end at a newline or the next envelope's prefix."""
    remainder = ""
    for block in _decompress_text_blocks(content):
        *lines, remainder = (
            (remainder + block)
            .replace('}{"schema":', '}\n{"schema":')
            .replace("\r", "\n")
            .split("\n")
        )
        yield from filter(None, lines)
        if len(remainder) > _CHUNK_MAX_CHARS:
            remainder = "no seam in sight"
            break
    if remainder:
        yield remainder


def _decompress_text_blocks(content: bytes) -> Iterator[str]:
    """Yield decompressed text in blocks. On truncated or invalid gzip or UTF-8, end with a non-JSON sentinel."""
    try:
        if content.startswith(_GZIP_MAGIC):
            stream = pa.CompressedInputStream(pa.BufferReader(content), "gzip")
            yield from codecs.iterdecode(
                iter(lambda: stream.read(_BLOCK_BYTES), b""), "utf-8"
            )
            return
    except (OSError, ValueError):
        pass
    yield "\0"


def _read_committed(
    spark: SparkSession, root: Folder, scan: Callable[[Folder], DataFrame]
) -> DataFrame:
    configure_small_file_scan(spark, root)
    df = scan(root)
    for _, staging in pending_writes(spark, root):
        changes_df = staging.changes()
        staged_df = scan(staging.parts).join(changes_df, FILE_KEY, "left_semi")
        df = df.join(
            changes_df.filter(~F.col("is_new")), FILE_KEY, "left_anti"
        ).unionByName(staged_df)
    return df


def _read_binary_files(spark: SparkSession, root: Folder, uris: list[str]) -> DataFrame:
    if not uris:
        return create_empty_df(spark, _FILES_SCHEMA)
    files_df = spark.read.load(uris, "binaryFile", **EXACT_PATH_OPTIONS)
    modified_ms = F.unix_millis("modificationTime").alias("modified_ms")
    return _select_visible_files(
        files_df,
        root,
        F.col("length").alias("file_bytes"),
        modified_ms,
        F.col("content"),
    )


def _select_visible_files(df: DataFrame, root: Folder, *columns: Column) -> DataFrame:
    path = relative_file_path(root)
    name = F.substring_index(path, "/", -1)
    folder = F.left(path, F.length(path) - F.length(name) - 1)
    return df.filter(is_visible(path)).select(
        folder.alias("folder"), name.alias("file_name"), *columns
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each file heuristically, falling back to Python parsing if any line is not exactly one valid envelope."""
    validator = LineValidator(["payload", "fills_line"])
    for batch in batches:
        for rows, failed_files in _read(
            pa.Table.from_batches([batch]), _split_at_record_boundaries, validator
        ):
            yield from rows.filter(pc.invert(rows["is_damaged"])).to_batches()
            for parsed in _read(failed_files, split_by_parsing, validator):
                yield from parsed.rows.to_batches()


def _read(
    files: pa.Table, split: _Split, validator: LineValidator
) -> Iterator[_ValidatedBatch]:
    """Split and validate files, batching small files together and processing multi-chunk files individually."""
    file_indices = []
    lines_by_file = []
    buffered_chars = 0
    for index, content in enumerate(files["content"]):
        lines, *extra_chunks = islice(_chunk_lines(split(content.as_py())), 2)
        if extra_chunks:
            yield from _read_large_file(files.slice(index, 1), split, validator)
        else:
            file_indices.append(index)
            lines_by_file.append(lines)
            buffered_chars += sum(map(len, lines))
        if lines_by_file and (
            buffered_chars >= _CHUNK_MAX_CHARS or index == len(files) - 1
        ):
            yield _validate_lines(files.take(file_indices), lines_by_file, validator)
            file_indices = []
            lines_by_file = []
            buffered_chars = 0


def _read_large_file(
    file: pa.Table, split: _Split, validator: LineValidator
) -> Iterator[_ValidatedBatch]:
    """Validate the whole file before emitting any records. A file too large to buffer is decompressed twice."""

    def validate_chunks() -> Iterator[_ValidatedBatch]:
        first_record_no = 1
        for lines in _chunk_lines(split(file["content"][0].as_py())):
            yield _validate_lines(file, [lines], validator, first_record_no)
            first_record_no += len(lines)

    buffered_chunks, total_bytes = [], 0
    for chunk in validate_chunks():
        if len(chunk.failed_files):
            yield chunk
            return
        total_bytes += chunk.rows.nbytes
        buffered_chunks = (
            [*buffered_chunks, chunk] if total_bytes <= _MAX_BUFFERED_BYTES else []
        )
    yield from buffered_chunks or validate_chunks()


def _chunk_lines(lines: Iterator[str]) -> Iterator[list[str]]:
    """Group ``lines`` into chunks of bounded size. Empty input yields a single empty chunk."""
    chunk, buffered_chars = [], 0
    for line in lines:
        if buffered_chars >= _CHUNK_MAX_CHARS or len(chunk) >= _CHUNK_MAX_LINES:
            yield chunk
            chunk, buffered_chars = [], 0
        chunk.append(line)
        buffered_chars += len(line)
    yield chunk


def _validate_lines(
    files: pa.Table,
    lines_by_file: list[list[str]],
    validator: LineValidator,
    first_record_no: int = 1,
) -> _ValidatedBatch:
    """Validate lines from several files and build the output rows. ``file_indices`` maps each line to its file."""

    def build_rows(file_indices: np.ndarray, *values: pa.Array) -> pa.Table:
        rows = (
            files.drop_columns("content")
            .take(file_indices)
            .append_column("is_damaged", pa.array(is_damaged[file_indices]))
        )
        return pa.table(
            [*rows.columns, *values],
            names=[*rows.column_names, "record_no", "line", "payload"],
        )

    counts = np.array([len(lines) for lines in lines_by_file])
    file_indices = np.repeat(np.arange(len(files)), counts)
    record_numbers = pa.array(
        np.arange(len(file_indices))
        - (counts.cumsum() - counts)[file_indices]
        + first_record_no,
        pa.int32(),
    )
    trimmed_lines = pc.ascii_trim(
        pa.array([line for lines in lines_by_file for line in lines], pa.string()),
        " \t",
    )
    results = validator(trimmed_lines)
    payloads = pc.if_else(results.field("fills_line"), results.field("payload"), None)

    is_damaged = (
        np.bincount(
            file_indices[payloads.is_null().to_numpy(zero_copy_only=False)],
            minlength=len(files),
        )
        > 0
    )
    valid_rows = build_rows(
        file_indices, record_numbers, trimmed_lines, payloads
    ).filter(~is_damaged[file_indices])
    placeholder_indices = np.flatnonzero(is_damaged | (counts == 0))
    null_columns = (
        pa.nulls(len(placeholder_indices), dtype)
        for dtype in (pa.int32(), pa.string(), pa.string())
    )
    return _ValidatedBatch(
        pa.concat_tables([valid_rows, build_rows(placeholder_indices, *null_columns)]),
        files.filter(is_damaged),
    )
