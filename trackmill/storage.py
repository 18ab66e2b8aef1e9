"""Access to the storage that Spark reads and writes: local disk, HDFS or an object store."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path qualified with its scheme and authority, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding those Spark treats as hidden; empty if it does not exist."""
        return (
            sorted(name for name, _ in self._entries(folder))
            if self.exists(folder)
            else []
        )

    def folders_with(self, parent: str, file_name: str) -> list[str]:
        """Return the sorted names of the subfolders of ``parent`` that contain ``file_name``."""
        escaped_parent = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent)
        statuses = self._fs.globStatus(self._path(f"{escaped_parent}/*/{file_name}"))
        return sorted(
            status.getPath().getParent().getName() for status in statuses or []
        )

    def files_below(self, folder: str) -> Iterator[str]:
        """Recursively yield the relative paths of the non-hidden files in a folder."""
        for name, is_folder in self._entries(folder):
            if is_folder:
                yield from (
                    f"{name}/{file}" for file in self.files_below(f"{folder}/{name}")
                )
            else:
                yield name

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files in a folder."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to a path that must not exist. Only single-file moves are guaranteed to be atomic."""
        self.make_folder(posixpath.dirname(target))
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
        folder = posixpath.join(parent, f"trackmill-temporary-{uuid.uuid4().hex}")
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        for status in self._fs.listStatus(self._path(folder)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name, status.isDirectory()


def get_access_error(spark: SparkSession, path: str) -> str | None:
    """Return an error message if the path is missing or inaccessible (e.g. access denied), otherwise None."""
    try:
        return None if Storage(spark, path).exists(path) else f"{path} does not exist"
    except Py4JJavaError as error:
        return f"{path} cannot be reached: {error.java_exception}"


def resolve_arrow_file_system(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified Spark path to an Arrow file system and path, for tasks that stream files directly."""
    scheme, _, rest = qualified_path.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    file_system, root = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"
