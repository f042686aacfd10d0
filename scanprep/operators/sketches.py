"""Approximate aggregations using fixed-size sketches, which take a single pass and do not shuffle raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from scanprep.functions.numbers import total
from scanprep.session import checkpoint

MERGE_BUCKETS = 512
COUNTERS_PER_FREQUENT_VALUE = 20
# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
DISTINCT_COUNT_PRECISION = 14


def group_for_partial_merge(df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Bucket rows for the first stage of a two-stage merge, so no single task receives every partition's sketch."""
    return df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        *by, "_lane"
    )


def frequent_values(df: DataFrame, value: Column, min_fraction: float) -> DataFrame:
    """Find the non-null values that occur in approximately ``min_fraction`` of the rows or more.

    Returns ``value, approx_rows, total_rows``. Each count's error is less than ``min_fraction / 5`` of all rows.
    """
    n_counters = math.ceil(COUNTERS_PER_FREQUENT_VALUE / min_fraction)
    top_k = F.expr(f"approx_top_k(value, {n_counters // 2}, {n_counters})").alias("top")
    values = df.select(value.alias("value")).where(F.isnotnull("value"))
    partials = checkpoint(
        group_for_partial_merge(values).agg(top_k, F.count("*").alias("n"))
    )
    candidates = partials.select(F.inline("top").alias("value", "n")).groupBy("value")
    counts = candidates.agg(F.sum("n").alias("approx_rows")).withColumn(
        "total_rows", partials.agg(total("n")).scalar()
    )
    return counts.where(F.col("approx_rows") >= F.col("total_rows") * min_fraction)


def approx_key_profile(df: DataFrame, by: str, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and each key's approximate distinct count ``approx_<key>``, per group and overall.

    The grand total row has a null group and also includes rows whose group is null.
    """
    # Sketches ignore empty strings, so values are hashed first.
    hashes = {key: F.when(F.isnotnull(key), F.xxhash64(key)) for key in keys}
    sketches = (
        F.hll_sketch_agg(value, DISTINCT_COUNT_PRECISION).alias(f"_{key}")
        for key, value in hashes.items()
    )
    partials = checkpoint(
        group_for_partial_merge(df, [by]).agg(F.count("*").alias("n_rows"), *sketches)
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(f"_{key}")).alias(f"approx_{key}")
        for key in keys
    )
    final_aggs = [total("n_rows").alias("n_rows"), *estimates]
    per_group = partials.dropna(subset=[by]).groupBy(by).agg(*final_aggs)
    return per_group.unionByName(partials.agg(*final_aggs), allowMissingColumns=True)
