"""Size-balanced shards clustered by metadata, using k-d tree partitioning and only built-in functions.

Each node is split along its widest metadata dimension at the byte-weighted median or, if it covers an odd
number of shards, at the nearest quantile on a shard boundary. The split points of a level are found together
by iterative histogram refinement. The tree is built on a narrow index and its nodes are stored in a DataFrame,
so the data collected to the driver does not grow with the row or shard count. Documents are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scanprep.functions.numbers import floor_div
from scanprep.llm.frames import document_key, unique_column_name
from scanprep.operators.ordering import rank_in_random_order
from scanprep.session import materialize

ROW_OVERHEAD_BYTES = 16
# A row's key in a dimension is its coordinate followed by a tie-breaking hash, so equal values can be split.
COORDINATE_BITS = 20
TIE_BITS = 40
BINS_PER_PASS = 8192
MIN_BINS_PER_NODE = 64
# Once a search range has at most this many rows, each key gets its own bin.
ROWS_PER_LAST_PASS = 1 << 16
# Duplicate rows are numbered in runs of at most 2**RUN_BITS rows.
RUN_BITS = 10
# A node takes under 100 bytes. Above this count, each node has too few rows to skew a shuffle join.
MAX_BROADCAST_NODES = 1 << 18


def stored_size(text_col: str) -> Column:
    """Return a row's size in a shard, in bytes."""
    return (
        F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long")
        + ROW_OVERHEAD_BYTES
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int | None = None,
    target_bytes: int = 1 << 30,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot``. Slots in a shard are contiguous from 0, in pseudorandom order.

    The shard count is ``n_shards`` if given, and otherwise derived from ``target_bytes``. A shard's size differs
    from the mean by at most the size of the largest row. Numeric dimensions cluster nearby values, and other
    dimensions cluster equal values. Widths are normalized over the whole corpus; the first dimension wins ties.

    A null text counts as zero bytes, and long texts are not truncated. Null and non-finite numbers map to the
    minimum of their dimension. Rows with the same id, text and dimensions, such as a document's epochs, are
    assigned independently. Small inputs may leave some shards empty, and an empty input gives an empty result.
    Existing columns with the three output names are overwritten.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError("Sharding needs a dimension and at least one shard.")
    run_col, slots_col, row_number_col = (
        unique_column_name(name, docs) for name in ("run", "places", "number")
    )
    size = stored_size(text_col)
    values = F.array(
        *(_to_numeric_dimension(docs, dimension) for dimension in dimensions)
    )
    content_hash = F.xxhash64(document_key(id_col, text_col), values).alias("content")

    def count_runs(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy(
                F.col(run_col).alias("run"), size.alias("size"), values.alias("values")
            ).count()
        )

    rows = docs.withColumn(run_col, F.struct(content_hash, F.lit(0).alias("part")))
    runs = count_runs(rows)
    finite_dims = [
        F.nullif(dim, F.lit(-math.inf)) for dim in _axes("values", dimensions)
    ]
    aggs = [F.sum(F.col("size") * F.col("count")), F.sum("count"), F.max("count")]
    total_bytes, n_rows, max_run_length, *ranges = runs.agg(
        *aggs, *(F.array(F.min(dim), F.max(dim)) for dim in finite_dims)
    ).first()
    if (max_run_length or 0) > 1 << RUN_BITS:
        # Duplicate rows differ only by position, so materialize them to keep the generated ids stable.
        part = F.shiftright(F.monotonically_increasing_id(), RUN_BITS).alias("part")
        runs = count_runs(
            rows := materialize(docs.withColumn(run_col, F.struct(content_hash, part)))
        )

    n_shards = n_shards or math.ceil((total_bytes or 1) / target_bytes)
    points = _build_points(runs, ranges, n_shards)
    for level in range((n_shards - 1).bit_length() if total_bytes else 0):
        points = _split_nodes(
            materialize(points),
            _axes("keys", dimensions),
            total_bytes / n_shards,
            1 << level,
            n_rows,
        )

    run_window = Window.partitionBy(run_col).orderBy(_tie_breaker(docs, text_col))
    run_slots = (
        _assign_run_slots(points, n_shards).toDF(run_col, slots_col).hint("merge")
    )
    # Hash the join key: Spark would cast a struct key, which would shuffle the texts again after the window.
    keyed = rows.withColumns({"size": size, run_col: F.xxhash64(run_col)})
    joined = keyed.withColumn(row_number_col, F.row_number().over(run_window)).join(
        run_slots, run_col
    )
    assignment = F.element_at(slots_col, F.col(row_number_col))
    return joined.withColumns(
        {"shard": assignment["shard"], "slot": assignment["slot"]}
    ).drop(run_col, slots_col, row_number_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _to_numeric_dimension(docs: DataFrame, dimension: Column | str) -> Column:
    column = F.col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(column).schema[0].dataType, NumericType):
        return F.xxhash64(column).cast("double")
    return F.when(
        F.abs(column.cast("double")) < math.inf, column.cast("double") + 0.0
    ).otherwise(-math.inf)


def _tie_breaker(docs: DataFrame, text_col: str) -> Column:
    """Build a sort key from all columns except the text, so that assignments within a run are deterministic."""
    escaped_names = (
        name.replace("`", "``") for name in docs.columns if name != text_col
    )
    return F.to_json(
        F.struct(F.lit(0), *(F.col(f"`{name}`") for name in escaped_names))
    )


def _axes(array_col: str, dimensions: Sequence) -> list[Column]:
    return [F.col(array_col)[axis] for axis in range(len(dimensions))]


def _build_points(
    runs: DataFrame, ranges: Sequence[Sequence[float | None]], n_shards: int
) -> DataFrame:
    """Build one point per row, assigned to the root node. Duplicate rows are distinguished by their copy index.

    A point's node covers ``n_shards`` shards starting at ``shard``; ``bytes_before`` is the size of all earlier shards.
    """
    running_count = F.sum("count").over(
        Window.partitionBy("run.content").orderBy("run.part", "size", "values")
    )
    copy_indices = F.sequence(F.col("beyond") - F.col("count"), F.col("beyond") - 1)
    copies = (
        runs.withColumn("beyond", running_count)
        .repartition("run")
        .withColumn("copy", F.explode(copy_indices))
    )
    row_hash = F.xxhash64("run.content", "copy")
    keys = []
    for value, (low, high) in zip(_axes("values", ranges), ranges):
        scaled = (
            F.lit(0.0)
            if low == high
            else F.greatest((value / 2 - low / 2) / (high / 2 - low / 2), F.lit(0.0))
        )
        coordinate = (scaled * ((1 << COORDINATE_BITS) - 1)).cast("long")
        keys.append(
            F.shiftleft(coordinate, TIE_BITS)
            + F.shiftrightunsigned(row_hash, 64 - TIE_BITS)
        )
    root = {
        "shard": F.lit(0),
        "n_shards": F.lit(n_shards),
        "bytes_before": F.lit(0).cast("long"),
    }
    return copies.select(
        "run", "size", row_hash.alias("identity"), F.array(*keys).alias("keys")
    ).withColumns(root)


def _split_nodes(
    points: DataFrame,
    keys: Sequence[Column],
    shard_bytes: float,
    n_nodes: int,
    n_rows: int,
) -> DataFrame:
    """Assign points to child nodes. A row goes left if its byte midpoint is at or before the node's ``goal`` offset.

    A node's split point is searched for in the key range ``low`` to ``high`` of dimension ``axis``. The range has
    ``n_inside`` bytes in ``n_rows`` rows and is preceded by ``n_below`` bytes, including earlier shards.
    """
    n_left_shards = F.shiftright("n_shards", 1)
    extents = []
    for axis, key in enumerate(keys):
        negative_width = F.shiftright(F.min(key), TIE_BITS) - F.shiftright(
            F.max(key), TIE_BITS
        )
        fields = {
            "narrowness": negative_width,
            "axis": F.lit(axis),
            "low": F.min(key),
            "high": F.max(key),
        }
        extents.append(F.struct(*(value.alias(name) for name, value in fields.items())))
    aggs = [
        F.min("bytes_before").alias("n_below"),
        F.sum("size").alias("n_inside"),
        F.count("*").alias("n_rows"),
    ]
    nodes = points.where(n_left_shards > 0).groupBy(
        "shard", ((F.col("shard") + n_left_shards) * shard_bytes).alias("goal")
    )
    nodes = nodes.agg(F.array_min(F.array(*extents)).alias("widest"), *aggs).select(
        "*", "widest.*"
    )
    nodes = materialize(
        _narrow_split_ranges(points, nodes.drop("widest", "narrowness"), n_nodes)
    )
    while (
        n_rows > ROWS_PER_LAST_PASS
        and not nodes.where(F.col("low") < F.col("high")).isEmpty()
    ):
        nodes = materialize(_narrow_split_ranges(points, nodes, n_nodes))

    pivot_goes_left = F.col("n_below") + F.col("n_inside") / 2 <= F.col("goal")
    is_right = F.col("key") >= F.col("low") + pivot_goes_left.cast("int")
    bytes_before_split = F.col("n_below") + F.col("n_inside") * pivot_goes_left.cast(
        "int"
    )
    child = {
        "shard": F.col("shard") + F.when(is_right, n_left_shards).otherwise(0),
        "n_shards": F.when(is_right, F.col("n_shards") - n_left_shards).otherwise(
            F.greatest(n_left_shards, F.lit(1))
        ),
        "bytes_before": F.when(is_right, bytes_before_split).otherwise(
            F.col("bytes_before")
        ),
    }
    return _with_nodes(points, nodes, n_nodes).withColumns(child).select(points.columns)


def _narrow_split_ranges(
    points: DataFrame, nodes: DataFrame, n_nodes: int
) -> DataFrame:
    """Narrow each node's search range to the histogram bin that contains its target byte offset."""
    key = F.col("key")
    low = F.col("low")
    high = F.col("high")
    n_bins = F.lit(max(BINS_PER_PASS // n_nodes, MIN_BINS_PER_NODE))
    bin_width = F.when(
        F.col("n_rows") > ROWS_PER_LAST_PASS, floor_div(high - low, n_bins) + 1
    ).otherwise(1)
    points_in_range = _with_nodes(points, nodes, n_nodes).where(key.between(low, high))
    bins = points_in_range.groupBy(
        "shard", "goal", "axis", "n_below", floor_div(key - low, bin_width)
    ).agg(
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.sum("size").alias("n_inside"),
        F.count("*").alias("n_rows"),
    )
    bin_window = Window.partitionBy("shard").orderBy("low")
    end_offset = F.col("n_below") + F.sum("n_inside").over(bin_window)
    target_offset = F.col("goal")
    starts_before = (end_offset - F.col("n_inside") < target_offset) | F.lag(
        "low"
    ).over(bin_window).isNull()
    ends_after = (end_offset >= target_offset) | F.lead("low").over(bin_window).isNull()
    split_bins = bins.withColumns(
        {"is_chosen": starts_before & ends_after, "reached": end_offset}
    ).where("is_chosen")
    return split_bins.withColumn(
        "n_below", F.col("reached") - F.col("n_inside")
    ).select(nodes.columns)


def _with_nodes(points: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Join each point to its node and add its ``key`` on the split axis. Points in leaf nodes get nulls."""
    joined = points.join(
        F.broadcast(nodes) if n_nodes <= MAX_BROADCAST_NODES else nodes, "shard", "left"
    )
    return joined.withColumn("key", F.get("keys", "axis"))


def _assign_run_slots(points: DataFrame, n_shards: int) -> DataFrame:
    """Return each run's hash with the ``shard`` and ``slot`` of its points. All points must be in leaf nodes."""
    shards = points.sparkSession.range(n_shards).select(
        F.col("id").cast("int").alias("shard")
    )
    leaf_points = materialize(
        points.select(F.xxhash64("run").alias("run"), "identity", "shard")
    )
    slots = rank_in_random_order(
        leaf_points, "shard", "identity", F.xxhash64("identity"), "slot", shards
    )
    return slots.groupBy("run").agg(
        F.sort_array(F.collect_list(F.struct("shard", "slot")))
    )
