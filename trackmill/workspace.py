"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackmill.storage import Storage

Metrics = dict[str, Any]

_TEMPORARY_TABLES: ContextVar[str | None] = ContextVar("temporary_tables", default=None)


def generate_unique_name() -> str:
    """Generate a unique name for a load, run or directory."""
    return uuid.uuid4().hex


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/trackmill/{prefix}-{generate_unique_name()}"


def new_intermediate_path(spark: SparkSession, prefix: str) -> str:
    """Like :func:`new_scratch_path`, but in a :func:`keeps_only_result` job the path is deleted when the job ends."""
    temp_dir = _TEMPORARY_TABLES.get()
    return (
        f"{temp_dir}/{prefix}-{generate_unique_name()}"
        if temp_dir
        else new_scratch_path(spark, prefix)
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackmill-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage, freezes nondeterministic results, and gives downstream joins accurate size statistics.
    """
    path = new_intermediate_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with temporary_folder(rows.sparkSession) as temp_dir:
            context = copy_context()
            context.run(_TEMPORARY_TABLES.set, temp_dir)
            return materialize(context.run(job, rows, *args, **kwargs))

    return wrapper


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that yields a new path on shared storage and deletes it on exit."""
    return Storage(spark, _get_checkpoint_dir(spark)).temporary_folder(
        _get_checkpoint_dir(spark)
    )


@contextmanager
def temporary_copy(
    spark: SparkSession, rows: DataFrame, *partitions: str
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the copy back through ``spark`` and delete it on exit.

    The copy is partitioned by the ``partitions`` columns, so filters on them benefit from partition pruning.
    """
    with temporary_folder(spark) as temp_dir:
        rows.write.parquet(temp_dir, partitionBy=list(partitions) or None)
        yield spark.read.schema(rows.schema).parquet(temp_dir)


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], object], **aggregates: str
) -> Metrics:
    """Run ``write`` on ``rows`` and return SQL aggregates over them, computed in the same pass.

    ``write`` must not shuffle: Spark only avoids double-counting retried tasks in a job's final stage.
    """
    observation = Observation()
    write(_observe_metrics(rows, observation, aggregates))
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Metrics]:
    """Like :func:`materialize`, but also return SQL aggregates over the written rows."""
    observation = Observation()
    materialized_df = materialize(_observe_metrics(rows, observation, aggregates))
    return materialized_df, observation.get


def _observe_metrics(
    rows: DataFrame, observation: Observation, aggregates: dict[str, str]
) -> DataFrame:
    return rows.observe(
        observation, *(F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so straggler tasks do not leave cores idle, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so unions and joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
