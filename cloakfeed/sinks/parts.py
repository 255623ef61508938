"""Executor side of a lake write: compress lines into part files that roll over based on compressed size.

The data left for a folder after a task's last full file is a *tail*: a complete gzip stream that the task returns
instead of writing, so that tails from many tasks or batches can be merged into full files. A long stream consists
of several line-aligned gzip members, so it can be split between two files without recompression.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cloakfeed.storage import Folder

# Each row is either a written file (``file_name``) or a ``tail``. ``origin`` is the partition ID that started it.
PARTS_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "window": pa.int64(),
        "origin": pa.int32(),
        "file_name": pa.string(),
        "tail": pa.binary(),
        "member_ends": pa.list_(pa.int64()),
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Gzip members below this size compress noticeably worse on their own than as part of a longer member.
_SMALL_MEMBER_BYTES = 32 << 10
# Members above this size are too expensive to recompress just to keep a file from growing by 25%.
# A member is closed once it reaches this size.
_LARGE_MEMBER_BYTES = 128 << 10
_DEFLATE_BYTES = 64 << 10
_INFLATE_BYTES = 1 << 20


@dataclass(frozen=True)
class RollingFileWriter:
    """Converts rows of ``folder``, ``window``, ``origin`` and either ``line`` or ``tail`` to ``PARTS_SCHEMA`` rows.

    Files are written under ``target`` and never mix folders or windows. For windows before ``open_from``,
    the last file is written regardless of size; for all other windows it is returned as a tail.
    """

    target: Folder
    file_bytes: int
    open_from: float

    def roll(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write part files. Only one is buffered at a time, so input should be grouped by folder and window."""
        for (folder, window), runs in groupby(
            _runs(batches), lambda run: (run[0][0].as_py(), run[1][0].as_py())
        ):
            part_rows = []
            for part in self._fill(runs):
                metadata = {"folder": folder, "window": window, "origin": part.origin}
                if part.is_full or window < self.open_from:
                    file_name = f"part-{part.origin:05}-{uuid.uuid4().hex}.json.gz"
                    with self.target.open_new(
                        f"{folder}/{file_name}".lstrip("/")
                    ) as stream:
                        stream.write(part.finish())
                    part_rows.append(metadata | {"file_name": file_name})
                else:
                    part_rows.append(
                        metadata
                        | {"tail": part.finish(), "member_ends": part.member_ends}
                    )
            yield pa.RecordBatch.from_pylist(part_rows, PARTS_SCHEMA)

    def _fill(self, runs: Iterator[pa.RecordBatch]) -> Iterator["_Part"]:
        part = _Part(self.file_bytes)

        def add_text(text: bytes, origin: int) -> Iterator[_Part]:
            nonlocal part
            start = 0
            while start < len(text):
                if end := text.rfind(b"\n", start, start + part.room()) + 1:
                    part.add_text(text[start:end], origin)
                elif part.measure():
                    end = start
                else:
                    # A single line exceeds the remaining capacity. Append it unless that would double the file size.
                    end = text.index(b"\n", start) + 1
                    member = zlib.compress(
                        text[start:end], zlib.Z_BEST_COMPRESSION, _GZIP_WBITS
                    )
                    if len(member) > self.file_bytes - part.slack:
                        yield _Part(0).add_member(member, origin)
                    else:
                        part.add_text(text[start:end], origin).measure()
                start = end
                if part.is_full:
                    yield part
                    part = _Part(self.file_bytes)

        for run in runs:
            if "line" in run.schema.names:
                lines = pa.ListArray.from_arrays(
                    [0, len(run)], run["line"].cast(pa.binary())
                )
                yield from add_text(
                    pc.binary_join(lines, b"\n")[0].as_py() + b"\n",
                    run["origin"][0].as_py(),
                )
                continue
            for origin, member in _iter_gzip_members(run):
                tolerance = (
                    part.slack if len(member) >= _LARGE_MEMBER_BYTES else -part.slack
                )
                if _SMALL_MEMBER_BYTES <= len(member) <= part.room() + tolerance:
                    if part.add_member(member, origin).is_full:
                        yield part
                        part = _Part(self.file_bytes)
                    continue
                with gzip.open(io.BytesIO(member)) as decompressed:
                    while text := decompressed.read(_INFLATE_BYTES):
                        yield from add_text(text + decompressed.readline(), origin)
        if part.origin is not None:
            yield part


class _Part:
    """An in-memory gzip file. New text counts at its uncompressed size until the file is next measured."""

    def __init__(self, file_bytes: int):
        self.origin: int | None = None
        self.slack = file_bytes // 8
        self.member_ends: list[int] = []
        self._file_bytes = file_bytes
        self._content = bytearray()
        self._compressor = None
        self._measured = self._unmeasured = 0

    @property
    def is_full(self) -> bool:
        return self._measured >= self._file_bytes

    def room(self) -> int:
        return max(0, self._file_bytes + self.slack - self._measured - self._unmeasured)

    def add_text(self, text: bytes, origin: int) -> "_Part":
        start = 0
        while start < len(text):
            end = text.find(b"\n", start + _DEFLATE_BYTES) + 1 or len(text)
            self._compressor = self._compressor or zlib.compressobj(
                zlib.Z_BEST_COMPRESSION, wbits=_GZIP_WBITS
            )
            self._unmeasured += end - start
            self._append(self._compressor.compress(text[start:end]), origin)
            if self._open_member_bytes() >= _LARGE_MEMBER_BYTES:
                self._end_member()
            start = end
        return self

    def add_member(self, member: bytes, origin: int) -> "_Part":
        return self._end_member()._append(member, origin)._end_member()

    def measure(self) -> bool:
        """Update the compressed size by flushing a copy of the compressor. Return whether there was new text."""
        pending_bytes, self._unmeasured = self._unmeasured, 0
        if pending_bytes:
            self._measured = len(self._content) + len(self._compressor.copy().flush())
        return pending_bytes > 0

    def finish(self) -> bytes:
        return bytes(self._end_member()._content)

    def _open_member_bytes(self) -> int:
        return len(self._content) - (self.member_ends[-1] if self.member_ends else 0)

    def _end_member(self) -> "_Part":
        if self._compressor:
            self._content += self._compressor.flush()
        if self._open_member_bytes():
            self.member_ends.append(len(self._content))
        self._compressor, self._measured, self._unmeasured = None, len(self._content), 0
        return self

    def _append(self, compressed: bytes, origin: int) -> "_Part":
        self._content += compressed
        self.origin = origin if self.origin is None else self.origin
        return self


def _iter_gzip_members(tails: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Yield ``(origin, member)`` for each gzip member, in order. A tail without ``member_ends`` is not split."""
    for origin, tail, ends in zip(
        *(tails[name].to_pylist() for name in ("origin", "tail", "member_ends"))
    ):
        yield from (
            (origin, tail[start:end])
            for start, end in pairwise([0, *(ends or [len(tail)])])
        )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into runs of consecutive rows with the same folder and window."""
    for batch in filter(len, batches):
        key_changed = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in batch.columns[:2])
        )
        boundaries = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )
