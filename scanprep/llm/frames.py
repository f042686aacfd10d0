"""DataFrame helpers shared by the corpus operators: skew-resistant joins and joining results back to input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.operators.joins import fits_broadcast
from scanprep.session import materialize, shuffle_partitions

ROWS_PER_SALT = 64
SALTS_PER_TASK = 16
SALTED_KEYS_PER_TASK = 4


def group_size() -> Column:
    """Return the row count aggregate that ``salted_join`` expects in its ``groups`` table."""
    return F.count("*").alias("group_size")


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Inner join rows to their group's attributes, tolerating skew where one key holds most of the rows.

    ``groups`` is a materialized table whose ``group_size`` is the row count per key; that column is dropped from
    the output. The table is broadcast if it is small enough. Otherwise the largest groups, a few per task, are
    salted using ``salt_by``; each remaining group is then smaller than a fraction of a task's share. Only a
    hash and a count are broadcast for each salted key.
    """
    group_attrs = groups.drop("group_size")
    if fits_broadcast(groups):
        return df.join(F.broadcast(group_attrs), key)
    n_partitions = shuffle_partitions(df.sparkSession)
    salt_col, hash_col = (
        unique_column_name(base_name, df, groups) for base_name in ("salt", "key_hash")
    )
    salts_needed = F.least(
        F.ceil(F.col("group_size") / ROWS_PER_SALT),
        F.lit(SALTS_PER_TASK * n_partitions),
    ).cast("int")
    large_groups = groups.where(F.col("group_size") > ROWS_PER_SALT).groupBy(
        F.xxhash64(key).alias(hash_col)
    )
    hot_keys = large_groups.agg(F.max("group_size").alias("group_size")).orderBy(
        F.desc("group_size"), hash_col
    )
    salt_counts = F.broadcast(
        hot_keys.limit(SALTED_KEYS_PER_TASK * n_partitions).select(
            hash_col, salts_needed.alias(salt_col)
        )
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.withColumn(hash_col, F.xxhash64(key))
            .join(salt_counts, hash_col, "left")
            .withColumn(salt_col, salt)
        )

    n_salts = F.coalesce(salt_col, F.lit(1))
    salted_rows = add_salt(df, F.pmod(F.xxhash64(salt_by), n_salts).cast("int")).drop(
        hash_col
    )
    replicated_attrs = add_salt(
        group_attrs, F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop(hash_col)
    return salted_rows.join(replicated_attrs, [key, salt_col]).drop(salt_col)


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    return salted_join(
        df, materialize(df.groupBy(key).agg(group_size(), *aggregates)), key, salt_by
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Only duplicate rows share a key."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, at most one row per ``key``, to the documents, replacing columns with the same names."""
    key_col = unique_column_name("key", docs, results)
    keyed_docs = docs.withColumn(key_col, key).drop(*results.drop("key").columns)
    return keyed_docs.join(
        materialize(results).withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used by any of the DataFrames, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
