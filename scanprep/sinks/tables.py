"""CSV and Parquet writers. Each write publishes a new version; see ``scanprep.versions``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep import versions
from scanprep.session import qualify_path, run_concurrently
from scanprep.sources.tables import CSV_DIALECT, read_latest_version

# Keep part files small, because splitting a CSV file on read requires an extra pass.
MAX_ROWS_PER_CSV_PART = 1_000_000


def write_table(
    df: DataFrame,
    folder: str,
    file_format: str = "csv",
    partition_by: Sequence[str] = (),
    index_col: str | None = None,
    note: str = "",
    compression: str | None = None,
) -> str:
    """Publish ``df`` as the next version of ``folder`` and return the version's path.

    CSV output includes a header; nulls are written as empty fields and empty strings as ``""``. ``index_col`` is
    written as an unnamed first column, like a pandas index. ``note`` is stored with the commit.
    ``compression`` is a Spark codec name; for CSV, ``read_table`` supports ``gzip`` and ``bzip2``.
    """
    if index_col is not None:
        df = df.select(
            F.col(index_col).alias(""),
            *(name for name in df.columns if name != index_col),
        )
    writer = df.write.format(file_format).partitionBy(*partition_by)
    if compression is not None:
        writer = writer.option("compression", compression)
    if file_format == "csv":
        writer = writer.options(
            **CSV_DIALECT,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            maxRecordsPerFile=MAX_ROWS_PER_CSV_PART,
        )
    version_path = versions.next_version(qualify_path(df.sparkSession, folder))
    writer.save(version_path)
    versions.commit(version_path, note)
    return version_path


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as Parquet and read it back to avoid recomputing it downstream."""
    return read_latest_version(
        df.sparkSession, write_table(df, folder, "parquet"), df.schema
    )


def write_splits(df: DataFrame, folder: str, file_format: str = "csv") -> str:
    """Write ``df`` partitioned by ``split_name`` in a single pass, replacing all splits atomically."""
    return write_table(df, folder, file_format, partition_by=["split_name"])


def write_audit(
    df: DataFrame, folder: str, is_saved: Column, partition_by: Sequence[str] = ()
) -> None:
    """Write the audit CSV tables ``saved``, ``not_saved``, ``all`` and ``counts``, partitioned by ``partition_by``."""
    counts = df.groupBy(*partition_by).agg(
        F.count_if(is_saved).alias("saved"),
        F.count_if(~is_saved).alias("not_saved"),
        F.count("*").alias("all"),
    )
    write_tables(
        folder,
        partition_by,
        saved=df.where(is_saved),
        not_saved=df.where(~is_saved),
        all=df,
        counts=counts,
    )


def write_tables(
    folder: str, partition_by: Sequence[str] = (), /, **tables: DataFrame
) -> None:
    """Write the tables concurrently as CSV, each to a subfolder with the table's name."""
    spark = next(iter(tables.values())).sparkSession
    write = partial(write_table, partition_by=partition_by)
    run_concurrently(
        spark,
        [partial(write, table, f"{folder}/{name}") for name, table in tables.items()],
    )
