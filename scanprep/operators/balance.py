"""Class balance statistics and chart data for dataset splits.

The input has a ``split_name`` column and a label column. Rows with a null label are excluded from class
counts. Split names are a small, known set; labels may have high cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.functions.numbers import safe_divide
from scanprep.functions.text import format_count_with_percent
from scanprep.operators.labels import add_display_label
from scanprep.operators.ordering import number_rows, running_totals
from scanprep.operators.splits import SPLIT_NAMES


def class_split_matrix(
    df: DataFrame, label_col: str = "label", splits: Sequence[str] = SPLIT_NAMES
) -> DataFrame:
    """Pivot to one row per class and one count column per split, including zero counts."""
    return _count_by_position(df, label_col, splits).toDF(label_col, *splits)


def unpivot_class_split_matrix(
    matrix: DataFrame, splits: Sequence[str] = SPLIT_NAMES
) -> DataFrame:
    """Unpivot the split columns into ``split_name`` and ``n``, preserving all other columns."""
    id_cols = [name for name in matrix.columns if name not in splits]
    by_position = matrix.toDF(
        *(
            f"_n{splits.index(name)}" if name in splits else name
            for name in matrix.columns
        )
    )
    return by_position.select(*id_cols, _unpivot_splits(splits, n="_n{}"))


def rank_classes(
    matrix: DataFrame, label_col: str = "label", by: str = "train"
) -> DataFrame:
    """Add a 1-based ``class_rank`` by descending count in split ``by``, or null if that split is missing."""
    if by not in matrix.columns:
        return matrix.withColumn("class_rank", F.lit(None).cast("int"))
    columns = matrix.columns
    by_position = matrix.toDF(*(f"_{position}" for position in range(len(columns))))
    ranked = number_rows(
        by_position,
        [F.desc(f"_{columns.index(by)}"), f"_{columns.index(label_col)}"],
        "_rank",
        start=1,
    )
    return ranked.withColumn("_rank", F.col("_rank").cast("int")).toDF(
        *columns, "class_rank"
    )


def label_distribution(
    df: DataFrame,
    label_col: str = "label",
    splits: Sequence[str] = SPLIT_NAMES,
    mapping: DataFrame | Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the label distribution of each split as stacked bar chart segments.

    Each row has the count ``n``, the ``split_total``, the percentage ``pct`` and the segment positions
    ``pct_bottom``, ``pct_mid`` and ``pct_top``, with labels stacked in code-point order. ``caption`` is
    null for empty segments. ``mapping`` provides short names for ``display_label``.
    """
    matrix = _count_by_position(df, label_col, splits)
    cumulative = running_totals(matrix, [label_col], matrix.columns[1:])
    if mapping is None:
        cumulative = cumulative.withColumn("display_label", F.col(label_col))
    else:
        cumulative = add_display_label(cumulative, mapping, label_col)
    segments = _unpivot_splits(
        splits, n="_n{}", below="_n{}_before", split_total="_n{}_total"
    )
    n = F.col("n")
    below = F.col("below")
    split_total = F.col("split_total")
    heights = {
        "pct": n,
        "pct_bottom": below,
        "pct_mid": below + n / 2,
        "pct_top": below + n,
    }
    return cumulative.select(label_col, "display_label", segments).select(
        "split_name",
        label_col,
        "display_label",
        n,
        split_total,
        *(
            safe_divide(height * 100.0, split_total).alias(name)
            for name, height in heights.items()
        ),
        F.when(n > 0, format_count_with_percent(n, split_total)).alias("caption"),
    )


def split_summary(
    df: DataFrame, distinct_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the row count, ``share`` of rows and distinct counts per split and overall (null ``split_name``).

    ``distinct_cols`` maps output names to the columns to count; it defaults to files, patients and classes.
    """
    distinct_cols = distinct_cols or {
        "n_files": "filename",
        "n_patients": "patient_id",
        "n_classes": "label",
    }
    counts = df.rollup("split_name").agg(
        F.count("*").alias("n_rows"),
        *(F.count_distinct(col).alias(name) for name, col in distinct_cols.items()),
    )
    # A rollup on empty input omits the grand total row, so add it explicitly.
    n_rows = df.agg(F.count("*").alias("n_rows"))
    zero_totals = n_rows.where(F.col("n_rows") == 0).withColumns(
        dict.fromkeys(distinct_cols, F.lit(0))
    )
    counts = counts.unionByName(zero_totals, allowMissingColumns=True)
    share = F.try_divide("n_rows", n_rows.scalar())
    return counts.select("split_name", "n_rows", share.alias("share"), *distinct_cols)


def _count_by_position(
    df: DataFrame, label_col: str, splits: Sequence[str]
) -> DataFrame:
    """Count labels per split into ``_n0``, ``_n1``, ..., since split names may contain dots or differ only in case."""
    labelled = df.where(F.isnotnull(label_col) & F.col("split_name").isin(list(splits)))
    counts = [
        F.count_if(F.col("split_name") == name).alias(f"_n{i}")
        for i, name in enumerate(splits)
    ]
    return labelled.groupBy(label_col).agg(*counts)


def _unpivot_splits(splits: Sequence[str], **templates: str) -> Column:
    """Unpivot into ``split_name`` and one column per template; ``template.format(position)`` names the source column."""

    def build_struct(position: int, split_name: str) -> Column:
        values = (
            F.col(template.format(position)).alias(name)
            for name, template in templates.items()
        )
        return F.struct(F.lit(split_name).alias("split_name"), *values)

    return F.inline(
        F.array(*(build_struct(position, name) for position, name in enumerate(splits)))
    )
