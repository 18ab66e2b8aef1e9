"""Commit protocols for write-once, idempotent append and overwrite outputs.

Each writes to a hidden staging folder, moves the files into place, and writes a commit marker last. A folder is only
committed once it has that marker, so atomic folder renames are not required: on an object store a move may fail
partway. Nothing is deleted: files from interrupted or overwritten runs remain in the hidden ``_staging`` and
``_replaced`` folders, which can be cleaned up while no job is writing there.
"""

import json
import posixpath
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from trackmill.storage import Storage
from trackmill.workspace import Metrics, run_concurrently, empty, generate_unique_name

# Partitioning a write by this column produces multiple outputs in a single pass.
ROUTE_COL = "route"
# Marks a folder as committed and stores the report returned by its write function.
COMMIT_MARKER = "_report.json"

_MAX_CONCURRENT_MOVES = 16

Result = TypeVar("Result")


def _new_staging_path(parent: str) -> str:
    return posixpath.join(parent, "_staging", generate_unique_name())


def is_committed(storage: Storage, folder: str) -> bool:
    """Return whether the folder has a commit marker."""
    return storage.exists(f"{folder}/{COMMIT_MARKER}")


def list_committed_names(storage: Storage, parent: str) -> list[str]:
    """Return the sorted names of the committed folders in ``parent``."""
    return storage.folders_with(parent, COMMIT_MARKER)


def read_commit_report(storage: Storage, folder: str) -> Any:
    """Read the write report stored in a folder's commit marker."""
    return json.loads(storage.read_text(f"{folder}/{COMMIT_MARKER}"))


def commit_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], Result]
) -> Result:
    """Create ``folder`` using ``write_fn(path)``, unless it is already committed.

    The result of ``write_fn`` is stored as JSON in the commit marker, so retries return the original report.
    """
    storage = Storage(spark, folder)
    if is_committed(storage, folder):
        return read_commit_report(storage, folder)
    parent, name = posixpath.split(folder)
    staging_path = _new_staging_path(parent)
    report = write_fn(staging_path)
    _promote_staged_output(storage, staging_path, parent, name, report)
    return report


def append_once(
    spark: SparkSession,
    output: str,
    name: str,
    write_fn: Callable[[str], Result],
    subfolder: str = "",
) -> Result:
    """Append the files written by ``write_fn(path)`` to ``output`` exactly once per ``name``.

    Files are committed to a hidden folder and then moved into place, so every visible file is final and a retry only
    moves pending files. Partition folders are preserved, a leading ``route=`` prefix is stripped, and ``subfolder``
    is inserted directly before the file name.
    """

    def write_with_manifest(path: str) -> dict:
        report, targets = write_fn(path), {}
        for relative_path in Storage(spark, path).files_below(path):
            folder, file_name = posixpath.split(
                relative_path.removeprefix(f"{ROUTE_COL}=")
            )
            targets[relative_path] = posixpath.join(folder, subfolder, file_name)
        return {"report": report, "targets": targets}

    commit_once(spark, get_append_folder(output, name), write_with_manifest)
    return finish_append(spark, output, name)


def get_append_folder(output: str, name: str = "") -> str:
    """Return the commit folder for an append. Hidden files written by the append remain in this folder."""
    return posixpath.join(output, "_appends", name)


def finish_append(spark: SparkSession, output: str, name: str) -> Any:
    """Move a committed append's pending files into ``output`` and return its report."""
    storage = Storage(spark, output)
    append_folder = get_append_folder(output, name)
    manifest = read_commit_report(storage, append_folder)

    def move_to_output(relative_path: str) -> None:
        target_path = posixpath.join(output, manifest["targets"][relative_path])
        # If the store implements move as copy and delete, an interruption can leave the file in both locations.
        if not storage.exists(target_path):
            storage.move(f"{append_folder}/{relative_path}", target_path)

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move_to_output, list(storage.files_below(append_folder))))
    return manifest["report"]


def list_appended_files(spark: SparkSession, output: str, name: str) -> list[str]:
    """Return the paths of the files that the named append added to ``output``."""
    targets = read_commit_report(
        Storage(spark, output), get_append_folder(output, name)
    )["targets"]
    return [posixpath.join(output, target) for target in targets.values()]


def sum_append_metrics(spark: SparkSession, output: str) -> Metrics:
    """Sum the metrics reported by all committed appends to ``output``."""
    storage = Storage(spark, output)
    totals = Counter()
    for name in list_committed_names(storage, get_append_folder(output)):
        totals.update(
            read_commit_report(storage, get_append_folder(output, name))["report"]
        )
    return dict(totals)


def read_appended(
    spark: SparkSession, folder: str, schema: str, nested: bool = False
) -> DataFrame:
    """Read a Parquet folder, recursively if ``nested``. Return an empty DataFrame if it does not exist."""
    if not Storage(spark, folder).exists(folder):
        return empty(spark, schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", nested).parquet(folder)
    )


def replace_output(
    spark: SparkSession, output: str, name: str, write_fn: Callable[[str], Result]
) -> Result:
    """Overwrite ``output/name`` using ``write_fn(path)``. Existing output is preserved if the write fails."""
    staging_path = _new_staging_path(output)
    result = write_fn(staging_path)
    _promote_staged_output(Storage(spark, output), staging_path, output, name)
    return result


def replace_routes(
    spark: SparkSession,
    output: str,
    routes: Iterable[str],
    write_fn: Callable[[str], Result],
) -> Result:
    """Like :func:`replace_output`, for a write partitioned by ``ROUTE_COL``. Routes with no rows become empty."""
    storage = Storage(spark, output)
    staging_path = _new_staging_path(output)
    result = write_fn(staging_path)
    for route in routes:
        _promote_staged_output(
            storage, f"{staging_path}/{ROUTE_COL}={route}", output, route
        )
    return result


def _promote_staged_output(
    storage: Storage, staging_path: str, output: str, name: str, report: Any = None
) -> None:
    """Move staged output into place. The marker is removed first and added last, so partial moves are uncommitted."""
    target_path = f"{output}/{name}"
    backup_path = f"{output}/_replaced/{generate_unique_name()}"
    if is_committed(storage, target_path):
        storage.move(f"{target_path}/{COMMIT_MARKER}", f"{backup_path}/{COMMIT_MARKER}")
    if storage.exists(target_path):
        storage.move(target_path, f"{backup_path}/{name}")
    storage.make_folder(staging_path)
    storage.move(staging_path, target_path)
    storage.write_text(f"{staging_path}{COMMIT_MARKER}", json.dumps(report))
    storage.move(f"{staging_path}{COMMIT_MARKER}", f"{target_path}/{COMMIT_MARKER}")


def replace_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``output/name`` with ``rows`` and return the written table."""
    replace_output(rows.sparkSession, output, name, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output}/{name}")


def replace_split_tables(
    rows: DataFrame, condition: str, output: str, name: str, other_name: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite two Parquet tables in one pass: ``name`` with rows matching the SQL condition, the other with the rest."""
    routed_df = rows.selectExpr(
        "*", f"if({condition}, '{name}', '{other_name}') AS {ROUTE_COL}"
    )
    replace_routes(
        rows.sparkSession,
        output,
        [name, other_name],
        routed_df.write.partitionBy(ROUTE_COL).parquet,
    )
    reader = rows.sparkSession.read.schema(rows.schema)
    return reader.parquet(f"{output}/{name}"), reader.parquet(f"{output}/{other_name}")


def replace_tables(
    spark: SparkSession, output: str, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run :func:`replace_table` for multiple tables concurrently."""
    write_tasks = (
        partial(replace_table, df, output, name) for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))
