"""Incremental ingest pipeline over shared topics, where each run processes only new data.

A run logs its archives first and is marked as finished last. Every step in between commits idempotently under the
run ID, so the next call completes a run that was interrupted at any point.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill import schemas
from trackmill.functions.text import strip
from trackmill.functions.uris import is_track_uri
from trackmill.plans.ingest.publish import publish_archives
from trackmill.plans.lookup.buckets import (
    bucket_list,
    bucket_no,
    is_listed_bucket,
    output_names,
)
from trackmill.plans.lookup.export import write_json_lines
from trackmill.plans.tracks.flat import export_flat_csv
from trackmill.sinks.commit import (
    get_append_folder,
    append_once,
    list_appended_files,
    commit_once,
    list_committed_names,
    read_commit_report,
)
from trackmill.sinks.flat_csv import read_flat_csv
from trackmill.sinks.run_log import RunLog
from trackmill.sources.topics import Topics
from trackmill.storage import Storage
from trackmill.streaming.uri_files import start_uri_files, get_topic_folder
from trackmill.workspace import Metrics, empty

log = logging.getLogger(__name__)

_FILE_KEY = ["bucket", "file_name"]
_TRACKED_ARCHIVE_SCHEMA = "bucket string, file_name string, written_at timestamp"


@dataclass(frozen=True)
class IncrementalIngest:
    """Incremental ingest of the buckets in ``topic_of``, whose order must not change between runs.

    Under ``output``, a bucket's URIs are appended to ``uri_files/topic=<its topic>``. Tracks for bucket number N are
    deduplicated and appended to ``tracks/tracks_bucket_N.json`` and ``csv/bucket_N``.
    """

    spark: SparkSession
    topics: Topics
    topic_of: Mapping[str, str]
    output: str

    def run(self, archives: DataFrame, catalog: DataFrame) -> Metrics:
        """Publish new archives, then process the bucket topics' unread messages, from any producer, into CSV."""
        if last_run_id := self._archives.last_run():
            self._finish(last_run_id, archives, catalog)
        listed_archives = archives.filter(is_listed_bucket(list(self.topic_of))).select(
            *_FILE_KEY, "written_at"
        )
        run_id = self._archives.add(
            listed_archives.join(self._archives.read_all(), _FILE_KEY, "anti")
        )
        return self._finish(run_id, archives, catalog)

    def read_csv(self) -> DataFrame:
        """Read the CSV rows of all finished runs, adding ``bucket`` and ``run_no``."""
        dfs = [empty(self.spark, f"bucket string, run_no int, {schemas.FLAT_TRACK}")]
        for run_id in list_committed_names(
            self._storage, f"{self.output}/runs/finished"
        ):
            for bucket in self._report(run_id)["n_tracks"]:
                df = read_flat_csv(
                    self.spark,
                    list_appended_files(self.spark, self._csv_folder(bucket), run_id),
                )
                dfs.append(df.select(F.lit(bucket), F.lit(int(run_id)), "*"))
        return reduce(DataFrame.union, dfs)

    def _finish(self, run_id: str, archives: DataFrame, catalog: DataFrame) -> Metrics:
        def run_stages(_: str) -> Metrics:
            publish_metrics = self._publish(run_id, archives)
            uris, n_batches = self._consume()
            n_tracks = self._flatten(run_id, self._look_up(run_id, uris, catalog))
            log.info(
                "run %s published %s and wrote %s", run_id, publish_metrics, n_tracks
            )
            return {
                "published": publish_metrics,
                "n_batches": n_batches,
                "n_tracks": n_tracks,
            }

        return commit_once(
            self.spark, f"{self.output}/runs/finished/{run_id}", run_stages
        )

    def _publish(self, run_id: str, archives: DataFrame) -> Metrics:
        manifest = self._archives.read(run_id)
        (min_written_at,) = manifest.select(F.unix_micros(F.min("written_at"))).first()
        if min_written_at is None:
            return {}
        # When the archives are stored in a table, the lower bound lets the scan skip content from earlier runs.
        new_archives = archives.filter(
            F.col("written_at") >= F.timestamp_micros(F.lit(min_written_at))
        ).join(manifest, _FILE_KEY, "semi")
        topic = F.element_at(
            bucket_list(list(self.topic_of.values())), bucket_no(list(self.topic_of))
        )
        return publish_archives(
            new_archives, self.topics, topic, f"{self.output}/runs/published/{run_id}"
        )[1]

    def _consume(self) -> tuple[DataFrame, int]:
        """Stream unread messages to URI files; return the URIs from unprocessed batches and the total batch count."""
        folder = f"{self.output}/uri_files"
        start_uri_files(
            self.topics.read_stream(sorted(set(self.topic_of.values()))), folder, None
        ).awaitTermination()
        batches = list_committed_names(self._storage, get_append_folder(folder))
        n_processed = sum(
            self._report(prev_run_id)["n_batches"]
            for prev_run_id in self._archives.runs()[-2:-1]
        )
        files = [
            file
            for batch in batches[n_processed:]
            for file in list_appended_files(self.spark, folder, batch)
        ]
        return self._read_uris(folder, files).distinct().filter(
            is_track_uri("uri")
        ), len(batches)

    def _read_uris(self, folder: str, files: list[str]) -> DataFrame:
        """Read the URI files in one scan, emitting each stripped line once per ``bucket`` mapped to its topic."""
        buckets_by_topic = {}
        for bucket, topic in self.topic_of.items():
            buckets_by_topic.setdefault(topic, []).append(bucket)
        prefixes = tuple(
            f"{get_topic_folder(folder, topic)}/" for topic in buckets_by_topic
        )
        topic_files = [file for file in files if file.startswith(prefixes)]
        if not topic_files:
            return empty(self.spark, "bucket string, uri string")
        lines = (
            self.spark.read.schema("value string, topic string")
            .option("basePath", folder)
            .text(topic_files)
        )
        buckets = F.create_map(
            *(F.lit(item) for pair in buckets_by_topic.items() for item in pair)
        )[F.col("topic")]
        return lines.select(
            F.explode(buckets).alias("bucket"), strip("value").alias("uri")
        )

    def _look_up(self, run_id: str, uris: DataFrame, catalog: DataFrame) -> list[str]:
        """Append each bucket's previously unseen tracks as JSON lines and return the new files."""
        track_log = RunLog(
            self.spark, f"{self.output}/runs/found", f"bucket string, {schemas.TRACK}"
        )
        if track_log.last_run() != run_id:
            track_log.add(
                uris.join(track_log.read_all(), ["bucket", "uri"], "anti").join(
                    catalog, "uri"
                )
            )
        folder = f"{self.output}/tracks"
        buckets = list(self.topic_of)
        append_once(
            self.spark,
            folder,
            run_id,
            lambda path: write_json_lines(track_log.read(run_id), buckets, path),
        )
        return list_appended_files(self.spark, folder, run_id)

    def _flatten(self, run_id: str, json_files: list[str]) -> dict[str, int]:
        n_tracks = {}
        for bucket, name in output_names(list(self.topic_of)).items():
            if bucket_files := [
                file
                for file in json_files
                if file.startswith(f"{self.output}/tracks/{name}/")
            ]:
                lines = self.spark.read.text(bucket_files).toDF("line_text")
                n_tracks[bucket] = export_flat_csv(
                    lines, self._csv_folder(bucket), load_name=run_id
                )["n_records"]
        return n_tracks

    def _csv_folder(self, bucket: str) -> str:
        return f"{self.output}/csv/bucket_{list(self.topic_of).index(bucket) + 1}"

    def _report(self, run_id: str) -> Metrics:
        return read_commit_report(
            self._storage, f"{self.output}/runs/finished/{run_id}"
        )

    @property
    def _archives(self) -> RunLog:
        return RunLog(
            self.spark, f"{self.output}/runs/archives", _TRACKED_ARCHIVE_SCHEMA
        )

    @property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.output)
