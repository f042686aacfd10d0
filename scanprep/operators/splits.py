"""Exact, reproducible stratified splits of any labelled table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.functions.numbers import widen_count, floor_div, seeded_hash, total
from scanprep.operators.joins import join_skewed
from scanprep.operators.ordering import rank_in_random_order, running_totals
from scanprep.operators.profiling import group_counts
from scanprep.session import checkpoint, materialize

# Default split names, ratios, minimum class size and random seed.
SPLIT_NAMES = ("train", "val", "test")
RATIOS = (0.7, 0.15, 0.15)
MIN_SAMPLES = 30
SEED = 42


def validate_ratios(ratios: Sequence[float]) -> None:
    """Raise ``ValueError`` unless there are three non-negative ratios that sum to 1."""
    if (
        len(ratios) != len(SPLIT_NAMES)
        or min(ratios) < 0
        or not math.isclose(sum(ratios), 1, abs_tol=1e-9)
    ):
        raise ValueError(
            f"The ratios of train, val and test must be non-negative and sum to 1, not {ratios}."
        )


def class_sizes(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Return the row count ``n`` per class, ignoring null and empty labels."""
    return group_counts(df.where(has_label(label_col)), [label_col])


def filter_min_support(
    df: DataFrame, label_col: str = "label", min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Keep only rows whose class has at least ``min_samples`` rows."""
    eligible_classes = materialize(
        class_sizes(df, label_col).where(F.col("n") >= min_samples)
    )
    return join_skewed(df, eligible_classes, label_col, "left_semi").select(df.columns)


def class_support(
    df: DataFrame, label_col: str = "label", min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Report each class's size and whether it meets ``min_samples`` (``kept``).

    Also reports how many classes and files would remain if that class's size were the threshold.
    """
    sizes = checkpoint(class_sizes(df, label_col).withColumnRenamed("n", "n_files"))
    per_size = sizes.groupBy("n_files").agg(
        F.count("*").alias("classes"), F.sum("n_files").alias("files")
    )
    count_cols = ["classes", "files"]
    thresholds = running_totals(per_size, [F.desc("n_files")], count_cols).select(
        "n_files",
        (F.col("n_files") >= min_samples).alias("kept"),
        *(
            (F.col(f"{name}_before") + F.col(name)).alias(f"{name}_at_threshold")
            for name in count_cols
        ),
    )
    return join_skewed(sizes, materialize(thresholds), "n_files").select(
        label_col, *thresholds.columns
    )


def split_quotas(
    sizes: DataFrame, label_col: str = "label", ratios: Sequence[float] = RATIOS
) -> DataFrame:
    """Add ``n_train``, ``n_val`` and ``n_test`` to a table of class sizes ``n``.

    Training rows are allocated first, then validation rows from the remainder. At each step the held-out
    size is computed in floating point and rounded up, matching scikit-learn: 31 of 100 rows are held out,
    because 1 - 0.7 is slightly greater than 0.3.
    """
    validate_ratios(ratios)
    train, val, test = ratios
    sizes = checkpoint(sizes)
    n_classes, n_rows = sizes.agg(F.count("*"), total("n")).first()
    n_held_out = math.ceil((1 - train) * n_rows)
    n_test = math.ceil((1 - val / (val + test)) * n_held_out) if val + test else 0
    quotas = _apportion(
        sizes, label_col, n_classes, F.col("n"), n_rows, n_rows - n_held_out, "n_train"
    )
    remaining = F.col("n") - F.col("n_train")
    quotas = _apportion(
        quotas,
        label_col,
        n_classes,
        remaining,
        n_held_out,
        n_held_out - n_test,
        "n_val",
    )
    return quotas.withColumn("n_test", remaining - F.col("n_val"))


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str,
    ratios: Sequence[float] = RATIOS,
    seed: int = SEED,
    min_samples: int = 1,
) -> DataFrame:
    """Add ``split_name`` so that every class meets its ``split_quotas`` exactly.

    Unlabelled rows and classes below ``min_samples`` are dropped. Assignment is pseudorandom and depends
    only on ``seed`` and the unique ``key``. The split is row-level, so one patient's files can leak across
    splits; use ``split_by_group`` to avoid this. ``df`` is read three times, so materialize it first if
    it is expensive to compute.
    """
    sizes = class_sizes(df, label_col).where(F.col("n") >= min_samples)
    bound_cols = F.col("n_train").alias("_train_end"), (
        F.col("n_train") + F.col("n_val")
    ).alias("_val_end")
    bounds = materialize(
        split_quotas(sizes, label_col, ratios).select(label_col, *bound_cols)
    )
    labelled = df.where(has_label(label_col))
    ranked = rank_in_random_order(
        labelled, label_col, key, seeded_hash(seed, "split", key), "_rank", bounds
    )
    rank = F.col("_rank")
    split_name = (
        F.when(rank < F.col("_train_end"), "train")
        .when(rank < F.col("_val_end"), "val")
        .otherwise("test")
    )
    return ranked.withColumn("split_name", split_name).drop(
        "_rank", "_train_end", "_val_end"
    )


def has_label(label_col: str) -> Column:
    return F.col(label_col).cast("string") != ""


def _apportion(
    classes: DataFrame,
    label_col: str,
    n_classes: int,
    size: Column,
    n_rows: int,
    n_target: int,
    output_col: str,
) -> DataFrame:
    """Allocate ``n_target`` rows in proportion to ``size`` using the largest remainder method.

    Ties resolve to the lower label.
    """
    scaled = widen_count(size) * n_target
    divisor = F.lit(max(n_rows, 1))
    base_quotas = classes.withColumns(
        {"_whole": floor_div(scaled, divisor), "_one": F.lit(1)}
    )
    ranked = running_totals(
        base_quotas,
        [(scaled % divisor).desc(), label_col],
        ["_whole", "_one"],
        n_classes,
    )
    should_round_up = F.col("_one_before") < n_target - F.col("_whole_total")
    return ranked.select(
        *classes.columns,
        (F.col("_whole") + should_round_up.cast("int")).alias(output_col),
    )
