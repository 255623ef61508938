"""File system operations that Spark's readers and writers do not provide. They also work on executors."""

import posixpath
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on a shared file system or object store. Methods take paths relative to it."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Resolve ``path``, which may lack a scheme, the same way Spark does."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        return cls(
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(hadoop_path)
            .toString()
        )

    @property
    def path(self) -> str:
        """The URI without its scheme and authority."""
        return re.sub(r"^\w+:(//[^/]*)?", "", self.uri).rstrip("/")

    def uri_of(self, rel_path: str) -> str:
        """Return the fully qualified URI to pass to Spark."""
        return f"{self.uri.rstrip('/')}/{rel_path}"

    def exists(self, rel_path: str = "") -> bool:
        """Return whether the file or folder exists."""
        return (
            self._system.get_file_info(self._locate(rel_path)).type
            != fs.FileType.NotFound
        )

    def files(self, rel_path: str = "") -> dict[str, int]:
        """List files recursively and return their sizes, keyed by path relative to ``rel_path``.

        Dotfiles (temporary files and checksums) are excluded.
        """
        base = self._locate(rel_path)
        entries = self._system.get_file_info(
            fs.FileSelector(base, allow_not_found=True, recursive=True)
        )
        files = (
            entry
            for entry in entries
            if entry.is_file and not entry.base_name.startswith(".")
        )
        return {entry.path[len(base) + 1 :]: entry.size for entry in files}

    def entries(self, rel_path: str = "") -> list[fs.FileInfo]:
        """List the direct children of a folder, including hidden ones."""
        return self._system.get_file_info(
            fs.FileSelector(self._locate(rel_path), allow_not_found=True)
        )

    def create(self, rel_path: str = "") -> None:
        """Create a folder if it does not exist."""
        self._system.create_dir(self._locate(rel_path))

    def read(self, rel_path: str) -> bytes:
        """Read the raw contents of a file."""
        with self._system.open_input_stream(
            self._locate(rel_path), compression=None
        ) as stream:
            return stream.read()

    def write(self, rel_path: str, content: bytes = b"") -> None:
        """Write a file atomically."""
        temp_path = posixpath.join(
            posixpath.dirname(rel_path), f".draft-{uuid.uuid4().hex}"
        )
        with self.open_new(temp_path) as stream:
            stream.write(content)
        self.move(temp_path, rel_path)

    def open_new(self, rel_path: str) -> NativeFile:
        """Open an output stream that writes raw bytes, without compression."""
        return self._put(
            rel_path,
            lambda path: self._system.open_output_stream(path, compression=None),
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file. This is idempotent, so it is safe under task retries."""
        try:
            self._put(
                target, lambda path: self._system.move(self._locate(source), path)
            )
        except OSError:
            if self.exists(source) or not self.exists(target):
                raise

    def discard_scratch(self, rel_path: str) -> None:
        """Delete a temporary file or folder that the caller itself created during this run."""
        path = self._locate(rel_path)
        (
            self._system.delete_file
            if self._system.get_file_info(path).is_file
            else self._system.delete_dir
        )(path)

    def _put[Result](
        self, rel_path: str, create_file: Callable[[str], Result]
    ) -> Result:
        """Create a file; on failure, create its parent folder and retry. Object stores never need the folder."""
        try:
            return create_file(self._locate(rel_path))
        except OSError:
            self.create(posixpath.dirname(rel_path))
            return create_file(self._locate(rel_path))

    @cached_property
    def _resolved(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.path
        return fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", self.uri), safe=":/@=")
        )

    @property
    def _system(self) -> fs.FileSystem:
        return self._resolved[0]

    def _locate(self, rel_path: str) -> str:
        return f"{self._resolved[1]}/{rel_path}".rstrip("/")
