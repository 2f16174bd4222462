"""List and read a mounted landing folder on the executors, so the driver keeps no per-file state."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from folioguard.operators.relational import single_row_df, union_all
from folioguard.sources.folders import has_entries, temporary_folder

# Paths are stored as bytes because file names may not be valid UTF-8.
ARRIVAL_SCHEMA = "path binary"
_ENTRY_SCHEMA = "path binary, modified_ms bigint, is_folder boolean"
_FILE_SCHEMA = "path string, modified_ms bigint, content binary"
# A task flushes its buffer once it reaches this many rows or bytes.
_HELD_ROWS, _HELD_BYTES = 10_000, 16 << 20
# Use few writer tasks, because each one can leave its last manifest only partially filled.
_PATHS_PER_WRITER = 500_000


def record_arrivals(
    spark: SparkSession, folder: str, ledger: str, max_files: int
) -> None:
    """Append new paths to the ledger as manifests of at most ``max_files`` paths, sorted by modification time."""
    if max_files < 1:
        raise ValueError(f"A batch must hold at least one file, not {max_files}")
    with temporary_folder(spark, f"{ledger}/_listings") as scratch:
        new_files = _list_files(spark, folder, scratch)
        if has_entries(spark, ledger):
            recorded_paths = spark.read.schema(ARRIVAL_SCHEMA).parquet(
                ledger, recursiveFileLookup=True
            )
            new_files = new_files.join(recorded_paths, "path", "left_anti")
        if num_writers := math.ceil(new_files.count() / _PATHS_PER_WRITER):
            sort_keys = "modified_ms", "path"
            paths = (
                new_files.repartitionByRange(*sort_keys)
                .coalesce(num_writers)
                .sortWithinPartitions(*sort_keys)
                .select("path")
            )
            # Write to a unique folder to avoid committing leftover output from an interrupted write.
            paths.write.option("maxRecordsPerFile", max_files).parquet(
                f"{ledger}/{uuid.uuid4().hex}"
            )


def read_arrivals(arrivals: DataFrame) -> DataFrame:
    """Read the files listed in ledger rows using the ``binaryFile`` schema. Empty and deleted files are skipped."""

    def read_partition(batches):
        import os
        from contextlib import suppress

        import pyarrow as pa

        for batch in batches:
            buffer, buffered_bytes = [], 0
            for path in batch["path"].to_pylist():
                with suppress(FileNotFoundError), open(path, "rb") as file:
                    path_str, modified_ms = (
                        path.decode(errors="replace"),
                        os.fstat(file.fileno()).st_mtime_ns // 10**6,
                    )
                    if content := file.read():
                        buffer.append(
                            {
                                "path": f"file:{path_str}",
                                "modified_ms": modified_ms,
                                "content": content,
                            }
                        )
                        buffered_bytes += len(content)
                if buffered_bytes >= _HELD_BYTES or len(buffer) >= _HELD_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

    paths = arrivals.repartition(arrivals.sparkSession.sparkContext.defaultParallelism)
    return paths.mapInArrow(read_partition, _FILE_SCHEMA).selectExpr(
        "path",
        "timestamp_millis(modified_ms) AS modificationTime",
        "bigint(length(content)) AS length",
        "content",
    )


def _list_files(spark: SparkSession, folder: str, scratch: str) -> DataFrame:
    """List files breadth-first, distributing each level's folders across tasks. Skips paths Spark treats as hidden."""

    def scan_partition(batches):
        import os
        from contextlib import suppress
        from itertools import islice

        import pyarrow as pa

        def is_hidden(name):
            return (
                name.startswith(b".")
                or name.endswith(b"._COPYING_")
                or (name.startswith(b"_") and b"=" not in name)
            )

        def scan_folder(parent):
            ignored_errors = [] if parent == folder.encode() else [FileNotFoundError]
            with suppress(*ignored_errors), os.scandir(parent) as listing:
                for entry in listing:
                    with suppress(FileNotFoundError):
                        if not is_hidden(entry.name) and (
                            entry.is_file() or entry.is_dir()
                        ):
                            modified_ms = entry.stat().st_mtime_ns // 10**6
                            yield {
                                "path": entry.path,
                                "modified_ms": modified_ms,
                                "is_folder": entry.is_dir(),
                            }

        entries = (
            entry
            for batch in batches
            for parent in batch["path"].to_pylist()
            for entry in scan_folder(parent)
        )
        while buffer := list(islice(entries, _HELD_ROWS)):
            yield pa.RecordBatch.from_pylist(buffer)

    parents = single_row_df(spark).select(lit(folder.encode()).alias("path"))
    levels = []
    while True:
        listing_path = f"{scratch}/{len(levels)}"
        parents.mapInArrow(scan_partition, _ENTRY_SCHEMA).write.parquet(listing_path)
        levels.append(spark.read.schema(_ENTRY_SCHEMA).parquet(listing_path))
        subfolders = levels[-1].where("is_folder").select("path")
        if subfolders.isEmpty():
            return union_all(levels).where("NOT is_folder")
        parents = subfolders.repartition(spark.sparkContext.defaultParallelism)
