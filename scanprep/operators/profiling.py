"""Counts, key profiles and duplicate checks for any table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.functions.numbers import total
from scanprep.operators.joins import join_skewed
from scanprep.operators.ordering import number_rows
from scanprep.session import materialize


def key_profile(
    df: DataFrame, keys: Sequence[str], weight: Column | str | None = None
) -> DataFrame:
    """Count rows (``n_rows``), distinct non-null keys (``n_keys``) and duplicated non-null keys (``n_repeated_keys``).

    Returns a single row. If ``weight`` is given, each input row counts that many times, which allows profiling a
    join without computing it.
    """
    key_counts = df.groupBy(*keys).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("_rows")
    )
    keys_not_null = reduce(and_, map(F.isnotnull, keys))
    return key_counts.agg(
        total("_rows").alias("n_rows"),
        F.count_if(keys_not_null).alias("n_keys"),
        F.count_if(keys_not_null & (F.col("_rows") > 1)).alias("n_repeated_keys"),
    )


def group_counts(df: DataFrame, cols: Sequence[str], dropna: bool = True) -> DataFrame:
    """Return the row count ``n`` per combination of values, excluding combinations with a null by default."""
    return (
        (df.dropna(subset=list(cols)) if dropna else df)
        .groupBy(*cols)
        .agg(F.count("*").alias("n"))
    )


def value_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Return the frequency table of a column, sorted by descending count."""
    return group_counts(df, [col], dropna).orderBy(F.desc("n"), col)


def code_frequencies(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute ranked frequency tables for several columns in a single pass: ``field, value, n, position``.

    Values are numbered globally, using range partitioning for large inputs. Each field's offset is then
    subtracted to get the rank within that field.
    """
    counts = materialize(
        group_counts(df.unpivot([], list(fields), "field", "value"), ["field", "value"])
    )
    sizes = dict(counts.groupBy("field").count().collect())
    numbered = number_rows(
        counts,
        ["field", F.desc("n"), "value"],
        "position",
        start=1,
        n_rows=sum(sizes.values()),
    )
    offset = sum(
        F.when(F.col("field") > field, size).otherwise(0).cast("long")
        for field, size in sizes.items()
    )
    return numbered.withColumn("position", (F.col("position") - offset).cast("int"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(col).dropna().distinct()


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicated non-null key, adding the key's row count as ``n_rows``."""
    duplicate_keys = (
        group_counts(df, [key]).where(F.col("n") > 1).withColumnRenamed("n", "n_rows")
    )
    return join_skewed(df, duplicate_keys, key).select(*df.columns, "n_rows")
