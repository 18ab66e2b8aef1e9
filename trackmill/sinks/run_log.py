"""An append-only Parquet table with one atomic commit per job run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackmill.sinks.commit import commit_once, list_committed_names
from trackmill.storage import Storage
from trackmill.workspace import empty


@dataclass(frozen=True)
class RunLog:
    """A write-ahead log with one numbered folder per run under ``path``. Jobs record work here before acting on it."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def runs(self) -> list[str]:
        """Return the names of the committed runs, oldest first."""
        return list_committed_names(Storage(self.spark, self.path), self.path)

    def last_run(self) -> str | None:
        return max(self.runs(), default=None)

    def next_number(self) -> int:
        return int(self.last_run() or 0) + 1

    def add(self, df: DataFrame) -> str:
        """Commit ``df`` as the next run and return the run name."""
        run_name = f"{self.next_number():08d}"
        commit_once(self.spark, f"{self.path}/{run_name}", df.write.parquet)
        return run_name

    def read(self, *run_names: str) -> DataFrame:
        if not run_names:
            return empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{run_name}" for run_name in run_names)
        )

    def read_all(self) -> DataFrame:
        return self.read(*self.runs())
