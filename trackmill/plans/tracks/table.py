"""A table of the latest record per track, maintained by upserts of fetched JSON and by catalog syncs."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill import schemas
from trackmill.functions.times import DAY, period_index
from trackmill.operators.ranking import latest_per_key
from trackmill.plans.tracks.records import ORIGIN_COLUMNS, extract_track_records
from trackmill.registry import query
from trackmill.sinks.merged_table import MergedTable
from trackmill.sinks.run_log import RunLog
from trackmill.sources.tables import read_table, read_track_file_lines
from trackmill.workspace import generate_unique_name, new_scratch_path

log = logging.getLogger(__name__)

_ROW_SCHEMA = (
    f"{schemas.TRACK}, written_at timestamp, file_name string, line_no bigint, item_no int, deleted boolean, "
    "first_written_at timestamp"
)
_CHANGE_SCHEMA = f"uri string, change_type string, changed_fields string, written_at timestamp, track struct<{schemas.TRACK}>"


def _latest_per_track(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows,
        ["uri"],
        ["written_at", *ORIGIN_COLUMNS],
        first_written_at=F.min("first_written_at"),
    )


class TrackTable:
    """The track table stored at ``path``, keyed by URI.

    Merges are row-level last-write-wins, ordered by ``written_at`` and then the lineage columns, so loads can be
    reordered, batched or replayed. Deletes leave a tombstone so that an older, late-arriving record cannot restore
    the track.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = MergedTable(
            spark, f"{path}/tracks", _ROW_SCHEMA, _latest_per_track
        )
        self._changes = RunLog(spark, f"{path}/changes", _CHANGE_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current tracks, with ``first_written_at`` and ``last_written_at``."""
        current = self._rows.read().filter("NOT deleted")
        return current.selectExpr(
            *schemas.TRACK_FIELDS, "first_written_at", "written_at AS last_written_at"
        )

    def upsert(self, lines: DataFrame) -> int:
        """Atomically upsert records from numbered JSON lines and return the number of distinct tracks in the batch."""
        records = extract_track_records(lines).filter("uri IS NOT NULL")
        return self._merge(
            generate_unique_name(), records.selectExpr("*", "false AS deleted")
        )

    def sync(self, catalog: DataFrame, synced_at: datetime | None = None) -> DataFrame:
        """Sync the table to match the catalog and return the change log, one row per URI on either side.

        The change log acts as a write-ahead log: if a run fails before applying it, the next run applies it.
        """
        if previous_run_id := self._changes.last_run():
            self._apply(previous_run_id)
        run_id = self._changes.add(
            diff_tracks(self._rows.read(), catalog, synced_at or datetime.now(UTC))
        )
        self._apply(run_id)
        return self._changes.read(run_id).select("uri", "change_type", "changed_fields")

    def _apply(self, run_id: str) -> None:
        changes = self._changes.read(run_id).filter("change_type != 'unchanged'")
        rows = changes.selectExpr(
            "uri",
            *(f"track.{field}" for field in schemas.TRACK_DETAIL_FIELDS),
            "written_at",
            f"'changes/{run_id}' AS file_name",
            "0L AS line_no",
            "0 AS item_no",
            "change_type = 'deleted' AS deleted",
        )
        self._merge(f"sync-{run_id}", rows)

    def _merge(self, load_name: str, rows: DataFrame) -> int:
        n_tracks = self._rows.merge(
            load_name, rows.selectExpr("*", "written_at AS first_written_at")
        )["n_rows"]
        log.info("merged %d tracks into %s", n_tracks, self._rows.path)
        return n_tracks


def diff_tracks(
    existing: DataFrame, catalog: DataFrame, synced_at: datetime
) -> DataFrame:
    """Diff the existing rows against the catalog. Each change is timestamped later than the row it replaces."""
    track_sql = f"struct({', '.join(schemas.TRACK_FIELDS)})"
    changed_fields_sql = ", ".join(
        f"if(old.{field} <=> new.{field}, NULL, '{field}')"
        for field in schemas.TRACK_DETAIL_FIELDS
    )
    return (
        existing.selectExpr(
            "uri", f"if(deleted, NULL, {track_sql}) AS old", "written_at"
        )
        .join(catalog.selectExpr("uri", f"{track_sql} AS new"), "uri", "full")
        .filter("old IS NOT NULL OR new IS NOT NULL")
        .withColumn(
            "written_at",
            F.greatest(F.lit(synced_at), F.expr("written_at + INTERVAL 1 MICROSECOND")),
        )
        .selectExpr(
            "*",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'deleted'
                    WHEN old <=> new THEN 'unchanged'
                    ELSE 'updated' END AS change_type""",
        )
        .selectExpr(
            "uri",
            "change_type",
            f"if(change_type = 'updated', concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
            "written_at",
            "if(change_type = 'unchanged', NULL, new) AS track",
        )
    )


@query
def track_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a track table with all earlier days in one batch, upsert the last day, and return the table."""
    output = output or new_scratch_path(spark, "track-table")
    lines = read_track_file_lines(spark, data_dir)
    (last_day,) = lines.agg(F.max(period_index("written_at", DAY))).first()
    is_before_last_day = F.col("written_at") < F.timestamp_seconds(
        F.lit((last_day or 0) * DAY)
    )
    table = TrackTable(spark, output)
    table.upsert(lines.filter(is_before_last_day))
    table.upsert(lines.filter(~is_before_last_day))
    return table.read()


@query
def track_catalog_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the fetched tracks, sync the table with the catalog and return the change log."""
    output = output or new_scratch_path(spark, "track-table")
    table = TrackTable(spark, output)
    table.upsert(read_track_file_lines(spark, data_dir))
    return table.sync(read_table(spark, data_dir, "track_catalog"))
