"""Reader for archives, which are files of concatenated pickled objects with no index or delimiter.

Jobs accept archives either as rows with a ``content`` column or as a file listing from :func:`open_archives`.
Files are streamed one object at a time, in parallel segments, so they may be far larger than memory.
"""

import io
import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackmill.functions.documents import to_document
from trackmill.functions.pickles import (
    StoredObject,
    read_objects,
    read_past_damage,
    get_string_field,
)
from trackmill.functions.printed import printed_length
from trackmill.operators.ordered import get_shuffle_partitions
from trackmill.sinks.archives import VOLUME_PATTERN
from trackmill.sinks.commit import COMMIT_MARKER
from trackmill.sources.listing import list_bucket_files
from trackmill.storage import Storage, resolve_arrow_file_system
from trackmill.workspace import (
    new_intermediate_path,
    materialize_with_metrics,
    generate_unique_name,
)

# Size thresholds above which a file or a row's inline content is split across tasks.
SPLIT_BYTES = 128 << 20
LARGE_CONTENT_BYTES = 6 << 20

_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 2_000
_SEGMENT_SCHEMA = "bucket string, file_name string, path string, start bigint, stop bigint, first_index bigint"
_STORED_FILE_SCHEMA = (
    "bucket string, file_name string, first_index bigint, path string, n_bytes bigint"
)
# A pickle STOP opcode followed by the start of the next object: a protocol header or, in protocols 0-1, a dict or list.
_CANDIDATE_BOUNDARY_PATTERN = re.compile(rb"\.(?:\x80[\x02-\x05]|\([dl]|[}\]][qr])")
# Marker and checksum files that jobs write alongside their output.
_METADATA_FILE_PATTERN = rf"(^|/)(_SUCCESS|{re.escape(COMMIT_MARKER)}|\.[^/]*\.crc)\z"

_DETAIL_EXTRACTORS = {
    "payload": (pa.binary(), lambda obj: obj.payload),
    "track_uri": (pa.string(), lambda obj: get_string_field(obj.value, "track_uri")),
    "object_type": (pa.string(), lambda obj: type(obj.value).__name__),
    "printed_length": (pa.int64(), lambda obj: printed_length(obj.value)),
    "document": (
        pa.struct(
            {"text": pa.string(), "n_values": pa.int64(), "problem": pa.string()}
        ),
        lambda obj: to_document(obj.value),
    ),
}

_Reader = Callable[[BinaryIO, int, int], Iterator[StoredObject]]


def open_archives(
    spark: SparkSession,
    roots: Mapping[str, str],
    folder: str = "",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """List the archives at ``folder`` (a folder or file) in each bucket, to be read in segments of ``split_bytes``.

    A folder of volumes is treated as a single archive named after the folder.
    """
    first_index = F.regexp_extract("file_name", VOLUME_PATTERN, 1).try_cast("bigint")
    return (
        list_bucket_files(spark, roots, folder)
        .where(~F.col("file_name").rlike(_METADATA_FILE_PATTERN))
        .withColumns(
            {
                "first_index": F.coalesce(first_index, F.lit(0)),
                "split_bytes": F.lit(split_bytes),
            }
        )
        .withColumn("file_name", F.regexp_replace("file_name", VOLUME_PATTERN, ""))
    )


def read_archive_objects(
    archives: DataFrame, *detail_cols: str, past_damage: bool = False
) -> DataFrame:
    """Return a row per object: ``bucket``, ``file_name``, 0-based ``object_index``, ``read_error`` and ``n_bytes``.

    ``detail_cols`` adds any of ``payload``, ``track_uri``, ``object_type``, ``printed_length`` and ``document``.
    Corrupt data produces a final row for its file, with ``read_error`` set and null size and details. With
    ``past_damage``, that row also has the corrupt range's ``n_bytes``, and reading resumes after the range.
    """
    schema = pa.schema(
        {
            "bucket": pa.string(),
            "file_name": pa.string(),
            "object_index": pa.int64(),
            "read_error": pa.string(),
        }
        | {"n_bytes": pa.int64()}
        | {name: _DETAIL_EXTRACTORS[name][0] for name in detail_cols}
    )
    reader = read_past_damage if past_damage else read_objects
    extractors = [_DETAIL_EXTRACTORS[name][1] for name in detail_cols]

    def to_batch(
        rows: list[tuple[str, str, int, str | None, int | None, StoredObject]],
    ) -> pa.RecordBatch:
        *base_arrays, objects = zip(*rows)
        detail_arrays = [
            [None if obj.error else extract(obj) for obj in objects]
            for extract in extractors
        ]
        return pa.record_batch([*base_arrays, *detail_arrays], schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for archive in _iter_rows(batches):
            bucket = archive["bucket"]
            file_name = archive["file_name"]
            for index, obj in enumerate(
                _read_archive_objects(archive, reader), archive["first_index"]
            ):
                rows.append((bucket, file_name, index, obj.error, obj.n_bytes, obj))
                n_bytes += len(obj.payload or b"")
                if len(rows) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                    yield to_batch(rows)
                    rows, n_bytes = [], 0
        if rows:
            yield to_batch(rows)

    inputs = (
        _distribute_contents(archives, reader)
        if "content" in archives.columns
        else [_split_files(archives, reader)]
    )
    return reduce(
        lambda a, b: a.union(b),
        (df.mapInArrow(read_partition, from_arrow_schema(schema)) for df in inputs),
    )


def _distribute_contents(archives: DataFrame, reader: _Reader) -> list[DataFrame]:
    """Keep small archives inline and spill large ones to shared storage so they can be split across tasks."""
    spark = archives.sparkSession
    df = archives.selectExpr("bucket", "file_name", "content", "0L AS first_index")
    is_large = F.octet_length("content") > LARGE_CONTENT_BYTES
    folder = new_intermediate_path(spark, "archives")
    spill_fn = partial(
        _write_contents_to_files, Storage(spark, folder).qualified(folder)
    )
    files, metrics = materialize_with_metrics(
        df.where(is_large).mapInArrow(spill_fn, _STORED_FILE_SCHEMA), n_files="count(*)"
    )
    if not metrics["n_files"]:
        return [df.where(~is_large)]
    return [
        df.where(~is_large),
        _split_files(files.withColumn("split_bytes", F.lit(_BUFFER_BYTES)), reader),
    ]


def _write_contents_to_files(
    qualified_folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row's content to a uniquely named file, so leftovers from failed or retried tasks are never read."""
    for archive in _iter_rows(batches):
        file_system, folder = resolve_arrow_file_system(qualified_folder)
        content = archive.pop("content")
        name = generate_unique_name()
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            f"{folder}/{name}", compression=None
        ) as stream:
            stream.write(content)
        yield pa.RecordBatch.from_pylist(
            [archive | {"path": f"{qualified_folder}/{name}", "n_bytes": len(content)}]
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows lazily, so only one large value is copied out of Arrow at a time."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _read_archive_objects(archive: dict, reader: _Reader) -> Iterator[StoredObject]:
    if "content" in archive:
        yield from reader(io.BytesIO(archive["content"]), 0, len(archive["content"]))
        return
    with _open_file(archive["path"]) as stream:
        yield from reader(stream, archive["start"], archive["stop"])


def _open_file(qualified_path: str) -> BinaryIO:
    file_system, path = resolve_arrow_file_system(qualified_path)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _split_files(files: DataFrame, reader: _Reader) -> DataFrame:
    """Split large files into byte ranges, then align them to object boundaries to form segments.

    For each range, a task guesses the first object's offset and counts the objects from there. A guess is accepted only
    if the previous segment ends at exactly that offset, so the result always matches a sequential read of the file.
    """
    file_cols = ["bucket", "file_name", "path", "first_index"]
    small_files = files.where("n_bytes <= split_bytes").selectExpr(
        *file_cols, "0L AS start", "n_bytes AS stop"
    )
    ranges = (
        files.where("n_bytes > split_bytes")
        .selectExpr("*", "explode(sequence(0, n_bytes - 1, split_bytes)) AS start")
        .selectExpr(*file_cols, "start", "least(start + split_bytes, n_bytes) AS stop")
    )
    candidates = ranges.repartition(
        get_shuffle_partitions(files), "path", "stop"
    ).mapInArrow(
        partial(_guess_segments, reader),
        f"{ranges.schema.toDDL()}, next_start bigint, n_objects bigint",
    )
    segments = candidates.groupBy(*file_cols).applyInArrow(
        lambda group: _reconcile_segments(reader, group), _SEGMENT_SCHEMA
    )
    return small_files.unionByName(segments).repartition(
        get_shuffle_partitions(files), "path", "stop"
    )


class _SegmentScan(NamedTuple):
    """The offset of the next object (-1 if the segment ends in corrupt data) and the segment's object count."""

    next_start: int
    n_objects: int


def _scan_segment(
    reader: _Reader, stream: BinaryIO, start: int, stop: int
) -> _SegmentScan:
    n_objects = 0
    for obj in reader(stream, start, stop):
        if obj.n_bytes is None:
            return _SegmentScan(-1, n_objects)
        start = start + obj.n_bytes
        n_objects = n_objects + 1
    return _SegmentScan(start, n_objects)


def _guess_object_start(stream: BinaryIO, start: int, stop: int) -> int:
    if start == 0:
        return 0
    for offset in range(start, stop, _BUFFER_BYTES):
        stream.seek(offset - 1)
        if boundary := _CANDIDATE_BOUNDARY_PATTERN.search(
            stream.read(_BUFFER_BYTES + 2)
        ):
            return offset + boundary.start()
    return stop


def _guess_segments(
    reader: _Reader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for byte_range in _iter_rows(batches):
        with _open_file(byte_range["path"]) as stream:
            start = _guess_object_start(stream, byte_range["start"], byte_range["stop"])
            scan = _scan_segment(reader, stream, start, byte_range["stop"])
        yield pa.RecordBatch.from_pylist(
            [byte_range | {"start": start} | scan._asdict()]
        )


def _reconcile_segments(reader: _Reader, candidates: pa.Table) -> pa.Table:
    """Build contiguous segments from a file's candidates (one per range), rescanning any with a wrong start offset."""
    segments = []
    start = 0
    first_index = candidates["first_index"][0].as_py()
    for candidate in candidates.sort_by("stop").to_pylist():
        scan = _SegmentScan(candidate.pop("next_start"), candidate.pop("n_objects"))
        if not 0 <= start < candidate["stop"]:
            continue
        if candidate["start"] != start:
            with _open_file(candidate["path"]) as stream:
                scan = _scan_segment(reader, stream, start, candidate["stop"])
        segments.append(candidate | {"start": start, "first_index": first_index})
        start = scan.next_start
        first_index = first_index + scan.n_objects
    return pa.Table.from_pylist(segments)
