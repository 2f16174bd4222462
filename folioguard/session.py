"""Spark session setup, configuration and shared scratch storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from folioguard.sources.folders import temporary_folder

_RUN_FOLDER_SETTING = "spark.folioguard.runFolder"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Documents cost far more to process than to shuffle, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in a cloned session. Disabling isolation lets the clones share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("folioguard").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings within a ``with`` block and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Returns their results in order. An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_task_settings(rows: DataFrame, rows_per_task: int) -> dict[str, str]:
    """Eagerly count ``rows`` and return settings that target ``rows_per_task`` rows per scan or shuffle task.

    By default, Spark does not add shuffle partitions as a table grows, and it sizes tasks by compressed bytes.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(rows.count() / rows_per_task)
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return {}
    num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor reaches and that outlives each of them: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="folioguard-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result under the current ``scratch_run`` or application folder."""
    return f"{_get_run_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_run(spark: SparkSession) -> Iterator[None]:
    """Store the intermediate results of a ``with`` block in a temporary folder that is deleted on exit.

    Write or collect any results you need inside the block. Intermediate results created outside one are not deleted.
    """
    with temporary_folder(spark, _get_run_folder(spark)) as folder, session_settings(
        spark, {_RUN_FOLDER_SETTING: folder}
    ):
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back to avoid recomputation.

    The result survives executor loss and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_run_folder(spark: SparkSession) -> str:
    return (
        spark.conf.get(_RUN_FOLDER_SETTING, None)
        or f"{get_shared_folder(spark)}/folioguard/{spark.sparkContext.applicationId}"
    )
