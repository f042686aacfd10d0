"""Spark session utilities and shared scratch space for truncating lineage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every column expression costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_STEPS = 8
BYTES_PER_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 * 1024 * 1024

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("scanprep").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so Spark and Python tasks resolve it to the same file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df`` without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the size threshold for automatic broadcast joins."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def with_unknown_size(df: DataFrame) -> DataFrame:
    """Discard the size estimate of ``df``, so Spark will not broadcast it without runtime statistics.

    When tasks read rows from a file listing, Spark estimates the output to be about as small as the listing. A union
    with an empty table that has no statistics invalidates that estimate without adding tasks.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def as_active(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` the thread's active session, the only place Spark looks up Python data sources."""
    session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``SMALL_BATCH_BYTES``, unless the session already sets a limit.

    A worker holds two batches at once, and rows containing whole files fill Spark's default of 64 MB. A row that
    exceeds the limit is still passed intact.
    """
    was_unset = spark.conf.get(BYTES_PER_BATCH_CONF, None) is None
    if was_unset:
        spark.conf.set(BYTES_PER_BATCH_CONF, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(BYTES_PER_BATCH_CONF)


def scratch_folder(spark: SparkSession, prefix: str = "table") -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, where every executor can reach it."""
    return f"{_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in scratch space and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, allows downstream column pruning, and gives the
    optimiser accurate size statistics.
    """
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to scratch space, preserving its partitioning."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(qualify_path(spark, configured_dir) + "/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="scanprep-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(f"file:{temp_dir}")
    return sc.getCheckpointDir()
