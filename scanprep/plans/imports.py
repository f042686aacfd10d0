"""Job that imports CSV tables from external tools into Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.schemas import column_names
from scanprep.session import materialize
from scanprep.sinks.tables import publish, write_tables
from scanprep.sources.tables import ORIGIN, infer_text_schema, read_table_with_origin


def import_csv(
    spark: SparkSession,
    table: str,
    out: str,
    order_col: str = "row_id",
    schema: str | None = None,
    range_bytes: int | None = None,
    mixed: bool = False,
) -> DataFrame:
    """Convert a CSV table to Parquet, recording the source row order and quarantining malformed records.

    Row order determines which file entry or patient diagnosis takes precedence. Spark does not preserve it, so it
    is stored in the monotonically increasing ``order_col``. ``schema`` declares the columns to read and defaults to
    all columns as strings. The part files of a ``mixed`` table may differ in columns, delimiters and line endings;
    see ``read_table``.

    A record is malformed if it has too few or too many fields, or a value of the wrong type. A permissive read would
    return it with nulls or misaligned values. Writes the valid ``rows`` as Parquet, plus the CSV tables
    ``malformed_records`` (with file path and byte offset) and ``report`` (counts for each file that has records).
    The data rows are not shuffled. Returns the valid rows.
    """
    schema = schema or infer_text_schema(spark, table, mixed)
    if order_col.lower() in map(str.lower, column_names(schema)):
        raise ValueError(
            f"{table} has a column {order_col} already; choose another name for the order."
        )
    raw_df = materialize(
        read_table_with_origin(
            spark, table, schema, keep_empty=True, range_bytes=range_bytes, mixed=mixed
        )
    )
    origin_df = raw_df.select(f"{ORIGIN}.*")
    malformed_df = origin_df.select(
        "path", "byte", F.col("malformed").alias("record")
    ).dropna()
    report_df = origin_df.groupBy("path").agg(
        F.count("*").alias("n_records"), F.count("malformed").alias("n_malformed")
    )
    write_tables(out, malformed_records=malformed_df, report=report_df)
    valid_df = raw_df.where(F.isnull(f"{ORIGIN}.malformed")).select(
        F.col(f"{ORIGIN}.position").alias(order_col), "*"
    )
    return publish(valid_df.drop(ORIGIN), f"{out}/rows")
