"""Helpers for building small inputs and comparing results."""

import io
import os
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackmill.registry import Query, get_reference_sql
from trackmill.session import build_session
from trackmill.sources.tables import SCHEMAS, read_table
from trackmill.storage import Storage

# Half an hour before midnight UTC, so that short test timelines span two days.
START_TIME = datetime(2025, 2, 3, 23, 30, tzinfo=UTC)
# Disable automatic broadcast joins and partition coalescing so that small inputs are planned like large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


class SimulatedInterrupt(Exception):
    """Raised to simulate an external interruption of a job."""


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def data_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the tables {name}",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def start_test_session() -> SparkSession:
    """Start a small local session with task retries and an unusual time zone to expose time zone dependencies."""
    settings = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tests", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_at_move(move_no: int = 1, into: str = ""):
    """Interrupt the enclosed job during move ``move_no``, counting only moves whose target path contains ``into``.

    Simulates a non-atomic, file-by-file object store move: one file is copied and no source files are deleted.
    """
    move_counter = count(1)
    original_move = Storage.move

    def move_or_interrupt(storage: Storage, source: str, target: str) -> None:
        current_move_no = next(move_counter) if into in target else 0
        if current_move_no == move_no:
            for file in sorted(
                path
                for path in [Path(source), *Path(source).rglob("[!.]*")]
                if path.is_file()
            )[-1:]:
                target_file = Path(target, file.relative_to(source))
                write_files(target_file.parent, {target_file.name: file.read_bytes()})
        if current_move_no >= move_no:
            raise SimulatedInterrupt
        original_move(storage, source, target)

    with patch.object(Storage, "move", move_or_interrupt), pytest.raises(
        (SimulatedInterrupt, StreamingQueryException)
    ):
        yield
    assert next(move_counter) > move_no


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame with large-table settings and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metrics = node.metrics()
        children = node.children()
        records_written = (
            metrics.apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with session_settings(
        df.sparkSession, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(to_arrow_table(records, schema), struct)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or collections of dicts have the same rows, ignoring order but counting duplicates."""
    actual, expected = (
        Counter(
            map(
                _to_hashable,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def pick(row: dict, *keys: str) -> dict:
    return {key: row[key] for key in keys}


def write_files(root: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def list_visible_files(folder: Path) -> list[Path]:
    files = (file for file in folder.rglob("*") if file.is_file())
    return sorted(
        file
        for file in files
        if all(part[0] not in "._" for part in file.relative_to(folder).parts)
    )


def read_folder_lines(folder: Path) -> list[str]:
    return [
        line.decode()
        for file in list_visible_files(folder)
        for line in file.read_bytes().splitlines()
    ]


class Tables:
    """A directory of Parquet tables that can be read with Spark, DuckDB or plain Python."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def frame(self, name: str) -> DataFrame:
        return read_table(self.spark, str(self.folder), name)

    def run(self, query: Query) -> list[dict]:
        return collect_rows(query(self.spark, str(self.folder)))

    def by_sql(self, query: Query) -> list[dict]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(
                    str(self.folder / f"{name}.parquet")
                ).create_view(name)
            return connection.sql(get_reference_sql(query)).to_arrow_table().to_pylist()


def write_tables(
    spark: SparkSession, folder: Path, rows_by_table: dict[str, list[dict]]
) -> Tables:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return Tables(spark, folder)
