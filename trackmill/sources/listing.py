"""Recursive file listing and whole-file reads. ``file_name`` is the path relative to the root.

Unlike Spark's built-in scans, these functions include empty files and names starting with ``_`` or ``.``.
"""

import logging
import posixpath
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from trackmill import schemas
from trackmill.operators.ordered import get_shuffle_partitions
from trackmill.storage import Storage, get_access_error, resolve_arrow_file_system
from trackmill.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

_ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.string(),
        "file_name": pa.string(),
        "path": pa.string(),
        "n_bytes": pa.int64(),
    }
    | {"written_at": pa.timestamp("us", "UTC"), "is_folder": pa.bool_()}
)
_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES = 16 << 20


def filter_accessible_roots(
    spark: SparkSession, roots: Mapping[str, str], folder: str = ""
) -> dict[str, str]:
    """Return the bucket roots whose ``folder`` exists and is accessible, logging a warning for the rest."""
    accessible_roots = {}
    for bucket, root in roots.items():
        if error := get_access_error(spark, posixpath.join(root, folder)):
            log.warning("skipping bucket %s: %s", bucket, error)
        else:
            accessible_roots[bucket] = root
    return accessible_roots


def list_bucket_files(
    spark: SparkSession, roots: Mapping[str, str], folder: str = ""
) -> DataFrame:
    """List files in all accessible buckets, returning the :func:`list_files` columns plus ``bucket``."""
    return _list_files_recursively(
        spark, filter_accessible_roots(spark, roots, folder), folder
    )


def list_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Recursively list files in ``root/folder`` with ``file_name``, full ``path``, ``n_bytes`` and ``written_at``."""
    return _list_files_recursively(spark, {"": root}, folder).drop("bucket")


def read_whole_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Recursively read ``root/folder``, returning one row per file with its ``content``."""
    files = list_files(spark, root, folder)
    return files.repartition(get_shuffle_partitions(files), "path").mapInArrow(
        _read_contents, schemas.RAW_OBJECT
    )


def _list_files_recursively(
    spark: SparkSession, roots: Mapping[str, str], folder: str
) -> DataFrame:
    """List files breadth-first, distributing each level's folders across tasks."""
    root_rows = [
        {
            "bucket": bucket,
            "file_name": folder,
            "path": Storage(spark, root).qualified(posixpath.join(root, folder)),
        }
        for bucket, root in roots.items()
    ]
    folders = spark.createDataFrame(pa.Table.from_pylist(root_rows, _ENTRY_SCHEMA))
    n_folders = max(len(root_rows), 1)
    levels = []
    while n_folders:
        repartitioned_df = folders.repartition(
            min(n_folders, get_shuffle_partitions(folders))
        )
        entries = repartitioned_df.mapInArrow(
            _list_entries, from_arrow_schema(_ENTRY_SCHEMA)
        )
        level_df, metrics = materialize_with_metrics(
            entries, n_folders="count_if(is_folder)"
        )
        levels.append(level_df)
        folders = level_df.where("is_folder")
        n_folders = metrics["n_folders"]
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parent in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = resolve_arrow_file_system(parent["path"])
        parent_info = file_system.get_file_info(path)
        entries = (
            [parent_info]
            if parent_info.is_file
            else file_system.get_file_info(arrow_fs.FileSelector(path))
        )
        for start in range(0, len(entries), _MAX_BATCH_ROWS):
            rows = [
                _build_entry_row(parent, entry, entry is parent_info)
                for entry in entries[start : start + _MAX_BATCH_ROWS]
            ]
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _build_entry_row(parent: dict, entry: arrow_fs.FileInfo, is_parent: bool) -> dict:
    paths = (
        {}
        if is_parent
        else {
            key: posixpath.join(parent[key], entry.base_name)
            for key in ("file_name", "path")
        }
    )
    return (
        parent
        | paths
        | {
            "n_bytes": entry.size,
            "written_at": entry.mtime,
            "is_folder": not entry.is_file,
        }
    )


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, n_bytes = [], 0
        for n_read, qualified_path in enumerate(batch["path"].to_pylist(), 1):
            file_system, path = resolve_arrow_file_system(qualified_path)
            with file_system.open_input_file(path) as file:
                contents.append(file.read())
            n_bytes += len(contents[-1])
            if n_bytes >= _MAX_BATCH_BYTES or n_read == batch.num_rows:
                metadata = batch[n_read - len(contents) : n_read].select(
                    ["file_name", "written_at"]
                )
                yield metadata.append_column("content", pa.array(contents, pa.binary()))
                contents, n_bytes = [], 0
