"""A keyed, merge-on-read Parquet table whose upsert cost depends on load size rather than table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trackmill.sinks.commit import commit_once, list_committed_names, read_commit_report
from trackmill.storage import Storage
from trackmill.workspace import Metrics, empty, write_with_metrics


@dataclass(frozen=True)
class MergedTable:
    """A table that merges rows with the same key using ``combine``, e.g. by keeping the latest or summing.

    ``combine`` must preserve the schema and give the same result however its input is split into loads. Each load is
    stored in its own folder and merged on read. After ``max_loads`` loads, they are compacted into the ``base`` of a
    new generation, whose ``_report.json`` lists the earlier bases still in use. Everything else in earlier generations
    can be expired. Only one writer at a time is supported.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    max_loads: int = 32

    def read(self) -> DataFrame:
        """Return the current merged snapshot of the table."""
        parts = self.parts()
        stored_df = self._read_parts(parts)
        return stored_df if len(parts) <= 1 else self.combine(stored_df)

    def read_loads(self) -> DataFrame:
        """Return the stored rows unmerged, for callers that do their own aggregation."""
        return self._read_parts(self.parts())

    def parts(self) -> list[str]:
        """Return the active folders relative to ``path``: bases (oldest first), then loads."""
        generation, names = self._current()
        prior_bases = (
            read_commit_report(Storage(self.spark, self.path), self._folder(generation))
            if generation
            else None
        )
        return [*(prior_bases or []), *(f"{generation:08d}/{name}" for name in names)]

    def merge(self, load_name: str, df: DataFrame, **aggregates: str) -> Metrics:
        """Upsert a load atomically and return ``n_rows`` and the given SQL aggregates over its combined rows.

        Replaying the latest load under the same name, as a restarted stream does, is a no-op.
        """
        generation, loads = self._current()
        load_folder = f"load-{load_name}"
        if load_folder not in loads and len(loads) >= self.max_loads:
            generation += 1
            commit_once(self.spark, self._folder(generation), self._fold)

        def write_load(path: str) -> Metrics:
            return write_with_metrics(
                self.combine(df),
                lambda out: out.write.parquet(path),
                n_rows="count(*)",
                **aggregates,
            )

        return commit_once(
            self.spark, f"{self._folder(generation)}/{load_folder}", write_load
        )

    def _fold(self, folder: str) -> list[str]:
        """Compact parts into a new base in ``folder`` and return the earlier bases excluded from compaction.

        A base is retained while it is more than twice the size of all later parts combined. The number of bases and
        the write amplification therefore grow only logarithmically with table size.
        """
        storage = Storage(self.spark, self.path)
        parts = self.parts()
        sizes = [storage.size(f"{self.path}/{part}") for part in parts]
        n_retained = 0
        while (
            parts[n_retained].endswith("/base")
            and sizes[n_retained] > 2 * sum(sizes[n_retained + 1 :]) > 0
        ):
            n_retained += 1
        self.combine(self._read_parts(parts[n_retained:])).write.parquet(
            f"{folder}/base"
        )
        return parts[:n_retained]

    def _read_parts(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{part}" for part in parts)
        )

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{generation:08d}"

    def _current(self) -> tuple[int, list[str]]:
        storage = Storage(self.spark, self.path)
        generation = max(map(int, list_committed_names(storage, self.path)), default=0)
        loads = list_committed_names(storage, self._folder(generation))
        return generation, ["base", *loads] if generation else loads
