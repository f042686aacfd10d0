"""Helpers for streaming from an inbox directory and starting checkpointed queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Exact results require state that grows with key cardinality, so store it on disk rather than on the heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
FILES_PER_BATCH = 1_000
MAX_FILE_AGE = "spark.scanprep.maxFileAge"


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a streaming DataFrame.

    Files are processed regardless of age, so the stream tracks every file name in memory. Set
    ``MAX_FILE_AGE`` (e.g. ``30d``) to evict and ignore files that much older than the newest file.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    max_age = spark.conf.get(MAX_FILE_AGE, "36500d")
    options = {
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": max_age,
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    interval: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes the available data and stops if it is ``None``.

    ``large_state`` applies any ``LARGE_STATE_SETTINGS`` not already set on the session, for this query only.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    state_settings = LARGE_STATE_SETTINGS if large_state else {}
    temp_settings = {
        key: value
        for key, value in state_settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in temp_settings.items():
        spark.conf.set(key, value)
    try:
        return (
            writer.option("checkpointLocation", f"{output_path}/_progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in temp_settings:
            spark.conf.unset(key)
