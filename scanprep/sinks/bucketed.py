"""Parquet folders bucketed by key, so joins on that key do not need to shuffle them.

Spark keeps bucketing metadata only in its catalog, so the folder is registered as a uniquely named external
table just long enough to write it or plan a read. No persistent metastore is required, and dropping the
table leaves the files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def append_bucketed(df: DataFrame, folder: str, key: str, n_buckets: int) -> None:
    """Append ``df`` to ``folder`` as one sorted file per bucket. All appends must use the same key and bucket count."""
    writer = (
        df.repartition(n_buckets, key)
        .write.format("parquet")
        .bucketBy(n_buckets, key)
        .sortBy(key)
    )
    with _external_table(
        df.sparkSession, folder, df.schema.toNullable().toDDL(), key, n_buckets
    ) as table_name:
        writer.mode("append").saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read all rows that ``append_bucketed`` has written to ``folder`` so far, partitioned by ``key``."""
    with _external_table(spark, folder, schema, key, n_buckets) as table_name:
        return spark.table(table_name)


@contextmanager
def _external_table(
    spark: SparkSession, folder: str, schema: str, key: str, n_buckets: int
) -> Iterator[str]:
    table_name = f"scanprep_{uuid.uuid4().hex}"
    escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
    bucket_clause = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS"
    # Without this option, brackets in the folder name would be treated as a glob pattern.
    source = "parquet OPTIONS (__globPaths__ false)"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING {source} {bucket_clause} LOCATION '{escaped_path}'"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
