"""Skew-aware joins for tables dominated by a hot key, such as a device's default patient id."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.operators.sketches import frequent_values
from scanprep.session import (
    broadcast_threshold_bytes,
    estimated_bytes,
    shuffle_partitions,
)

# A hot key must meet both thresholds: a fraction of all rows (so at most ~200 qualify) and of one task's rows.
HOT_KEY_FRACTION = 0.005
MIN_TASKS_FILLED = 0.25
# Salts are hash-partitioned across tasks. With this many, the largest of 10,000 tasks is about 1.3 times the mean.
SALTS_PER_TASK = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= broadcast_threshold_bytes(df.sparkSession)


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, handling skewed join keys in ``left``. ``how`` is inner or a left join type.

    If ``right`` is small enough, it is broadcast and skew does not matter. Otherwise a scan of the key
    column detects the hot keys. Their left rows are salted across tasks in proportion to their frequency,
    and their right rows are replicated for each salt. Adaptive query execution alone is not enough: it
    does not optimise a skewed join when one side is an aggregate on the join key, as in most joins here.
    It does split a hot key in an unaggregated ``right``.

    If ``left`` is expensive to compute twice, pass ``left_keys``, a materialized table of its keys, to scan instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted.")
    if fits_broadcast(right):
        return left.join(F.broadcast(right), on, how)
    n_salts = _salts_per_key(left if left_keys is None else left_keys, on)
    if n_salts is None:
        return left.join(right, on, how)
    # Include the partition id so that exact duplicate rows can get different salts.
    salted = left.withColumn(
        "_salt", F.pmod(F.hash(*left.columns, F.spark_partition_id()), n_salts)
    )
    replicated = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")


def join_reports(reports: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of reports that have one row per group, like a null-safe full outer join."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)
    return unioned.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in by)
    )


def _salts_per_key(df: DataFrame, key: str) -> Column | None:
    """Return the salt count for each row's key, or None if there are no hot keys. Keys are collected as hashes."""
    key_hash = F.xxhash64(F.col(key).cast("string"))
    n_partitions = shuffle_partitions(df.sparkSession)
    entries = []
    for hash_value, key_count, n_rows in frequent_values(
        df, key_hash, HOT_KEY_FRACTION
    ).collect():
        tasks_filled = n_partitions * key_count / n_rows
        if tasks_filled > MIN_TASKS_FILLED:
            entries.append(
                f"{hash_value}L, {min(key_count, math.ceil(tasks_filled * SALTS_PER_TASK))}"
            )
    return (
        F.coalesce(
            F.try_element_at(F.expr(f"map({', '.join(entries)})"), key_hash), F.lit(1)
        )
        if entries
        else None
    )
