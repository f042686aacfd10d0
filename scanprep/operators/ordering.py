"""Order-dependent operations that avoid moving a large table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanprep.session import checkpoint, shuffle_partitions

MAX_ROWS_FOR_ONE_TASK = 100_000
BLOCKS_PER_TASK = 4

# monotonically_increasing_id stores the row position in this many low bits and the partition id above them.
_POSITION_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by ``order_by``.

    Uses an aggregate instead of a window, so a hot key is partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(df.columns)


def descending_key(int_col: Column | str) -> Column:
    """Reverse the sort order of an integer column for ``first_per_key``. Unlike negation it cannot overflow."""
    return F.bitwise_not(int_col)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 0,
    n_rows: int | None = None,
) -> DataFrame:
    """Add a global bigint row number in the given order, which must have no ties.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. Pass ``n_rows`` if the count is already known, so that small inputs use a single partition.
    """
    if _fits_one_task(n_rows):
        single_partition = df.repartition(1).sortWithinPartitions(*order_by)
        return single_partition.withColumn(
            name, F.monotonically_increasing_id() + start
        )
    ranges = _materialize_sorted_ranges(df, order_by)
    [(offset, _)] = _range_offsets(ranges, [F.lit(1)])
    position = F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return ranges.withColumn(name, offset + position + start).drop("_id")


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    counts: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """For each count column ``c``, add ``c_before``, its cumulative sum over preceding rows, and ``c_total``.

    See ``number_rows`` for ``order_by`` and ``n_rows``.
    """
    partition_window = Window.partitionBy(_range_partition_id())
    if _fits_one_task(n_rows):
        ranges = number_rows(df, order_by, "_id", n_rows=n_rows)
        offsets_and_totals = [
            (0, F.sum(name).over(partition_window)) for name in counts
        ]
    else:
        ranges = _materialize_sorted_ranges(df, order_by)
        offsets_and_totals = _range_offsets(ranges, counts)
    cumulative_window = partition_window.orderBy("_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    new_cols = {}
    for name, (offset, grand_total) in zip(counts, offsets_and_totals):
        new_cols[f"{name}_before"] = (
            offset + F.sum(name).over(cumulative_window) - F.col(name)
        )
        new_cols[f"{name}_total"] = F.lit(grand_total).cast("bigint")
    return ranges.withColumns(new_cols).drop("_id")


def rank_in_random_order(
    df: DataFrame,
    group_col: str,
    key_col: str,
    random_key: Column,
    name: str,
    groups: DataFrame,
    weight: str | None = None,
) -> DataFrame:
    """Rank each group's rows from 0 by a uniform 64-bit ``random_key``, breaking ties by ``key_col``.

    A window per group would send a class with a third of the rows to one task. Instead, the leading bits of
    ``random_key`` split each group into evenly sized blocks, which are ranked independently and offset by the
    sizes of the preceding blocks. ``groups`` has one row for each group to keep. Its columns are joined to
    the rows through the blocks, so that join is not skewed either. ``df`` is read twice.

    With a ``weight`` column, a row's rank is the sum of the weights of the preceding rows.
    """
    block_bits = (BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    block_keys = [group_col, "_block"]
    rows = df.withColumn("_random", random_key).withColumn(
        "_block", F.shiftright("_random", 64 - block_bits)
    )
    row_weight = F.lit(1) if weight is None else F.col(weight)
    blocks = (
        rows.groupBy(*block_keys)
        .agg(F.sum(row_weight).alias("_size"))
        .join(groups, group_col)
    )
    offset = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy("_block")
    ) - F.col("_size")
    block_window = Window.partitionBy(*block_keys).orderBy("_random", key_col)
    position = (F.row_number() if weight is None else F.sum(row_weight)).over(
        block_window
    )
    # The window leaves the rows sorted by block, so a sort-merge join needs no extra shuffle or sort on that side.
    ranked = rows.withColumn("_position", position).join(
        blocks.withColumn("_offset", offset).hint("merge"), block_keys
    )
    rank = (F.col("_offset") + F.col("_position") - row_weight).alias(name)
    return ranked.select(*df.columns, *groups.drop(group_col).columns, rank)


def fill_gaps(df: DataFrame, by: Sequence[str], index_col: str, size: int) -> DataFrame:
    """Add a row for each missing index below ``size`` in every group, with 0 in the value columns.

    Each row is exploded to cover the missing indexes that follow it, so the input is read once and never
    joined to a full index grid. A group has at most ``size`` rows.
    """
    window = Window.partitionBy(*by).orderBy(index_col)
    span_start = F.when(F.lag(index_col).over(window).isNull(), 0).otherwise(
        F.col(index_col)
    )
    span_end = F.lead(index_col, default=size).over(window) - 1
    filled = df.withColumn("_span", F.sequence(span_start, span_end)).withColumn(
        "_index", F.explode("_span")
    )
    is_original = F.col("_index") == F.col(index_col)
    value_cols = [name for name in df.columns if name not in (*by, index_col)]
    return filled.select(
        *by,
        F.col("_index").alias(index_col),
        *(
            F.when(is_original, F.col(name)).otherwise(0).alias(name)
            for name in value_cols
        ),
    )


def _fits_one_task(n_rows: int | None) -> bool:
    return n_rows is not None and n_rows <= MAX_ROWS_FOR_ONE_TASK


def _materialize_sorted_ranges(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, then checkpoint because partition bounds are resampled on each evaluation."""
    ranges = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(ranges.withColumn("_id", F.monotonically_increasing_id()))


def _range_partition_id() -> Column:
    return F.shiftright("_id", _POSITION_BITS).cast("int")


def _range_offsets(
    ranges: DataFrame, value_cols: Sequence[Column | str]
) -> list[tuple[Column, int]]:
    """For each value column, return its sum over the partitions preceding a row's own, and its grand total.

    Collects one row per partition to the driver.
    """
    per_partition = ranges.groupBy(_range_partition_id()).agg(*map(F.sum, value_cols))
    sums = {partition_id: values for partition_id, *values in per_partition.collect()}
    results = []
    for col_index in range(len(value_cols)):
        ordered_sums = (
            sums[i][col_index] if i in sums else 0
            for i in range(max(sums, default=0) + 1)
        )
        *offsets, grand_total = accumulate(ordered_sums, initial=0)
        lookup = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
        results.append((F.get(lookup, _range_partition_id()), grand_total))
    return results
