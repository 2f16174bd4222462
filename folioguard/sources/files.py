"""Batch and streaming readers that load each file in a landing folder as a binary row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from folioguard.operators.relational import broadcast_if_small
from folioguard.session import materialize
from folioguard.sources.arrivals import ARRIVAL_SCHEMA, record_arrivals, read_arrivals
from folioguard.sources.folders import is_folder, get_local_path, path_exists

FILES_PER_BATCH = 100
# By default, a stream skips files over a week older than the newest, which can drop copies with a preserved mtime.
MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file under the folder as one row with the ``raw_documents`` schema."""
    return _to_raw_documents(
        spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
        )
    )


def stream_files(
    spark: SparkSession, folder: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and newly arriving files with the same schema as ``read_files``."""
    return _to_raw_documents(
        _read_stream(spark, folder, "binaryFile", _BINARY_FILE_SCHEMA, max_files)
    )


def stream_landed_files(
    spark: SparkSession, folder: str, checkpoint: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Like ``stream_files``, but for a single run from ``checkpoint`` over the currently available files.

    Spark's file source keeps every file's status on the driver. To avoid this, executors list a mounted folder into
    a ledger in the checkpoint, and the source reads one manifest from it per micro-batch. Falls back to
    ``stream_files`` for other file systems, globs, streaming sink output and checkpoints created without a ledger.
    """
    ledger = f"{checkpoint}/arrivals"
    local_path = get_local_path(spark, folder)
    has_metadata_log = path_exists(spark, f"{checkpoint}/sources") or path_exists(
        spark, f"{folder}/_spark_metadata"
    )
    if local_path and (
        path_exists(spark, ledger)
        or (is_folder(spark, folder) and not has_metadata_log)
    ):
        record_arrivals(spark, local_path, ledger, max_files)
        return _to_raw_documents(
            read_arrivals(_read_stream(spark, ledger, "parquet", ARRIVAL_SCHEMA, 1))
        )
    return stream_files(spark, folder, max_files)


def find_new_files(
    source_files: DataFrame, ingested_files: DataFrame
) -> DataFrame | None:
    """Return the ``read_files`` rows not yet ingested, matched on path and modification time, or None if none are new.

    The anti join uses only file metadata, and the result opens only files in the new files' modification time range.
    """
    join_keys = ["file_path", "file_modified_at"]
    modified_at = col("file_modified_at")
    new_keys = materialize(
        source_files.select(*join_keys).join(ingested_files, join_keys, "left_anti")
    )
    time_range = new_keys.agg(
        unix_micros(F.min(modified_at)), unix_micros(F.max(modified_at))
    ).first()
    if None in time_range:
        return None
    candidates = source_files.where(
        modified_at.between(*(timestamp_micros(lit(bound)) for bound in time_range))
    )
    return candidates.join(broadcast_if_small(new_keys), join_keys, "left_semi")


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for many small files. By default, Spark uses one task to list each file and one to read 32."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }


def _read_stream(
    spark: SparkSession, folder: str, file_format: str, schema: str, max_files: int
) -> DataFrame:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files
    )
    return reader.load(folder, file_format, schema, maxFileAge=MAX_FILE_AGE)


def _to_raw_documents(files: DataFrame) -> DataFrame:
    return files.select(
        col("path").alias("file_path"),
        col("modificationTime").alias("file_modified_at"),
        col("length").alias("file_size_bytes"),
        "content",
    )
