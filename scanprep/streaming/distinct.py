"""Exact distinct counts over a stream.

Structured Streaming does not support distinct aggregations, and ``dropDuplicates`` would send every row of a
hot key to one task. Instead, seen values are tracked as grouping keys, which allows partial aggregation before
the shuffle, and each micro-batch adds its new groups to the stored counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.sinks.keyed import KeyedTable


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp used by ``is_new_group``."""
    return df.withColumn("_batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return the ``is_new`` aggregate, which is true if the group did not appear in any earlier micro-batch."""
    return (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")


def upsert_counts(
    table: KeyedTable, increments: DataFrame, count_cols: Sequence[str], batch_id: int
) -> None:
    """Upsert ``increments``, adding their ``count_cols`` to the stored counts.

    The table's ``last_batch`` column prevents double counting when a micro-batch is replayed after a restart.
    """
    stored = table.read().select(
        *table.keys, F.struct(*count_cols, "last_batch").alias("stored")
    )
    is_replay = F.col("stored.last_batch").eqNullSafe(batch_id)
    totals = {
        name: F.zeroifnull(f"stored.{name}")
        + F.when(is_replay, 0).otherwise(F.col(name))
        for name in count_cols
    }
    table.upsert(
        increments.join(stored, table.keys, "left").withColumns(
            {**totals, "last_batch": F.lit(batch_id)}
        )
    )
