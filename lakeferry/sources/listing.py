"""List a lake's objects as a DataFrame, for storage that does not provide an inventory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.frames import create_report_df
from lakeferry.storage.files import FileSystemClient

OBJECT_COLUMNS = (
    "lake_path string, object_key string, size_bytes bigint, modified_at timestamp_ntz"
)
TABLE_DIR_DEPTH = 3

RecordBatches = Iterator[pa.RecordBatch]


def list_objects(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Return one row per file under ``roots``, including hidden and empty files, as input for the inventory reports.

    Spark's built-in listing is collected on the driver and skips marker and leftover files. This listing is
    distributed across the executors by lake, then by table, then by partition. Executors access storage
    through Arrow file systems, using the credentials in their own environment.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    uris = {
        root.rstrip("/"): _to_arrow_uri(FileSystemClient(spark, root).uri(root))
        for root in roots
    }

    def expand_entries(entries_df: DataFrame, depth: int | None) -> DataFrame:
        repartitioned_df = entries_df.repartition(
            num_partitions, "lake_path", "object_key"
        )
        return repartitioned_df.mapInArrow(
            _make_directory_expander(uris, depth), OBJECT_COLUMNS
        )

    lakes_df = create_report_df(
        spark, [(root, "", None, None) for root in uris], OBJECT_COLUMNS
    )
    tables_df = expand_entries(lakes_df, TABLE_DIR_DEPTH)
    partitions_df = expand_entries(tables_df, 1)
    return expand_entries(partitions_df, None)


def _to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for Arrow, which requires ASCII and only recognizes S3 by the ``s3`` scheme."""
    return re.sub("^s3[an]:", "s3:", quote(uri, safe="%/:@"))


def _make_directory_expander(
    uris: Mapping[str, str], depth: int | None
) -> Callable[[RecordBatches], RecordBatches]:
    """Build a ``mapInArrow`` function that expands directory rows (null size) by ``depth`` levels, or fully if None."""

    def list_entries(
        filesystem: fs.FileSystem, folder: str, depth: int | None
    ) -> Iterator[fs.FileInfo]:
        for entry in filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True, recursive=depth is None)
        ):
            if entry.is_file or depth == 1:
                yield entry
            elif depth:
                yield from list_entries(filesystem, entry.path, depth - 1)

    def expand_directories(batches: RecordBatches) -> RecordBatches:
        get_filesystem = cache(fs.FileSystem.from_uri)
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            for directory in batch.filter(batch["size_bytes"].is_null()).to_pylist():
                root = directory["lake_path"]
                filesystem, base_path = get_filesystem(uris[root])
                entries = list(
                    list_entries(
                        filesystem,
                        f"{base_path}/{directory['object_key']}".rstrip("/"),
                        depth,
                    )
                )
                columns = [
                    [root] * len(entries),
                    [entry.path[len(base_path) + 1 :] for entry in entries],
                    [entry.size if entry.is_file else None for entry in entries],
                    [
                        entry.mtime_ns // 1000 if entry.is_file else None
                        for entry in entries
                    ],
                ]
                yield pa.record_batch(columns, schema=batch.schema)

    return expand_directories
