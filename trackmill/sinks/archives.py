"""Writer for archives, which are files of concatenated serialized objects."""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmill.storage import Storage, resolve_arrow_file_system

# A large archive is stored as a folder of volumes, each named after the index of its first object.
VOLUME_BYTES = 512 << 20
VOLUME_NAME_TEMPLATE = "volume-from-%018d.bin"
VOLUME_PATTERN = r"(?:^|/)volume-from-(\d{18})\.bin\z"


def with_volume_names(
    objects: DataFrame, volume_bytes: int = VOLUME_BYTES
) -> DataFrame:
    """Append a volume file name to ``archive_name``, derived from ``byte_offset`` and ``object_index``."""
    volume_window = Window.partitionBy(
        "archive_name", F.expr(f"byte_offset div {volume_bytes}")
    )
    path = F.format_string(
        f"%s/{VOLUME_NAME_TEMPLATE}",
        "archive_name",
        F.min("object_index").over(volume_window),
    )
    return objects.withColumn("archive_name", path)


def write_archives(objects: DataFrame, folder: str) -> int:
    """Write one file per ``archive_name``, with ``content`` ordered by ``byte_offset``, and return the file count.

    Files are staged in a sibling folder and moved into place, so failed or retried tasks leave no partial output.
    """
    qualified_folder = Storage(objects.sparkSession, folder).qualified(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_file_system(qualified_folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, archive_rows in groupby(rows, itemgetter("archive_name")):
            if name.startswith("/") or ".." in name.split("/"):
                raise ValueError(f"the archive name {name!r} leads out of the folder")
            target_path = posixpath.join(base_path, name)
            staging_path = f"{base_path}-unfinished/{uuid.uuid4().hex}"
            for path in (target_path, staging_path):
                file_system.create_dir(posixpath.dirname(path))
            with file_system.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for row in archive_rows:
                    stream.write(row["content"])
            file_system.move(staging_path, target_path)
            yield pa.record_batch({"archive_name": [name]})

    Storage(objects.sparkSession, folder).make_folder(folder)
    sorted_df = objects.repartition("archive_name").sortWithinPartitions(
        "archive_name", "byte_offset"
    )
    return (
        sorted_df.select("archive_name", "content")
        .mapInArrow(write_partition, "archive_name string")
        .count()
    )
