"""Group-aware splits that keep related rows, such as a patient's scans, together, and data leakage checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.functions.numbers import seeded_hash, total
from scanprep.operators.joins import join_skewed
from scanprep.operators.ordering import (
    first_per_key,
    descending_key,
    rank_in_random_order,
)
from scanprep.operators.splits import RATIOS, SEED, SPLIT_NAMES, has_label, split_quotas
from scanprep.session import materialize


class GroupSplit(NamedTuple):
    """The ``rows`` with their ``split_name``, and a ``report`` per class and split, including zero counts.

    The report has ``n_groups``, ``n_rows``, ``quota`` and ``quota_error`` (``n_rows`` minus ``quota``).
    """

    rows: DataFrame
    report: DataFrame


def split_by_group(
    df: DataFrame,
    label_col: str,
    group_col: str,
    ratios: Sequence[float] = RATIOS,
    seed: int = SEED,
    min_samples: int = 1,
) -> GroupSplit:
    """Assign whole groups to train, val and test, stratified so that each class approximates its ``split_quotas``.

    The largest group of each class goes to train, so every class appears in training and an oversized group, such
    as a device's default id, cannot dominate a held-out split. Any excess over the train quota is deducted equally
    from val and test. The other groups are ordered randomly, and each goes to the split containing its midpoint.
    A count therefore differs from its quota by at most the size of the second-largest group, or by that excess if
    it is larger.

    A group with several labels is assigned by its most frequent one, the lowest on ties. Its other rows go to the
    same split, so the bound no longer holds for their classes. Rows with a null group key form a single group.
    Unlabelled rows and classes below ``min_samples`` are dropped. Only per-group counts are ranked, and ``df`` is
    read twice.
    """
    labelled = df.where(has_label(label_col)).withColumn("_group", F.struct(group_col))
    counts = materialize(
        labelled.groupBy(F.col(label_col).alias("label"), "_group").agg(
            F.count("*").alias("n")
        )
    )
    class_sizes = (
        counts.groupBy("label")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_samples)
    )
    quotas = materialize(split_quotas(class_sizes, "label", ratios))
    counts = join_skewed(counts, quotas, "label", "left_semi")
    groups = materialize(
        first_per_key(counts, ["_group"], [descending_key("n"), "label"])
    )
    assignments = materialize(
        counts.join(_assign_splits(groups, quotas, seed), "_group")
    )

    keyed = labelled.drop("split_name").withColumn(
        "_group", F.struct("_group", F.col(label_col).alias("label"))
    )
    split_lookup = assignments.select(
        F.struct("_group", "label").alias("_group"), "split_name"
    )
    rows = join_skewed(keyed, split_lookup, "_group").drop("_group")
    return GroupSplit(
        rows, _quota_report(assignments, quotas).withColumnRenamed("label", label_col)
    )


def find_split_leakage(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Find key values that occur in more than one split. ``keys`` maps each ``kind`` to its ``value`` expression.

    Returns the sorted ``splits``, ``n_rows``, and the row counts in train, val and test. Null and empty values are
    ignored. Counts are partially aggregated before the shuffle, so a hot key causes no skew.
    """
    stacked = F.stack(
        F.lit(len(keys)),
        *(arg for kind, value in keys.items() for arg in (F.lit(kind), value)),
    )
    key_values = df.select(stacked.alias("kind", "value"), "split_name").where(
        F.col("value") != ""
    )
    per_split = key_values.groupBy("kind", "value", "split_name").agg(
        F.count("*").alias("n")
    )
    per_value = per_split.groupBy("kind", "value").agg(
        F.sort_array(F.collect_list("split_name")).alias("splits"),
        F.sum("n").alias("n_rows"),
        *(
            total(F.when(F.col("split_name") == name, F.col("n"))).alias(f"n_{name}")
            for name in SPLIT_NAMES
        ),
    )
    return per_value.where(F.size("splits") > 1)


def leaked_shares(
    df: DataFrame, leaks: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Count the val and test rows that share a key value with train: per kind, overall, and as a fraction."""
    held_out = df.where(F.col("split_name").isin(*SPLIT_NAMES[1:]))
    held_out = held_out.select(
        "split_name", *(value.alias(kind) for kind, value in keys.items())
    )
    flagged = held_out
    for kind in keys:
        train_leaks = leaks.where((F.col("kind") == kind) & (F.col("n_train") > 0))
        leak_flags = train_leaks.select(
            F.col("value").alias(kind), F.lit(True).alias(f"_{kind}")
        )
        flagged = join_skewed(flagged, leak_flags, kind, "left", left_keys=held_out)
    counts = flagged.groupBy("split_name").agg(
        F.count("*").alias("n_rows"),
        *(F.count(f"_{kind}").alias(f"n_{kind}_in_train") for kind in keys),
        F.count_if(reduce(or_, (F.isnotnull(f"_{kind}") for kind in keys))).alias(
            "n_leaked"
        ),
    )
    return counts.withColumn("leaked_share", F.col("n_leaked") / F.col("n_rows"))


def _assign_splits(groups: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Assign a ``split_name`` to each group, given its row count ``n``."""
    random_key = seeded_hash(seed, "split by group", "_group")
    largest = F.max(F.struct("n", random_key.alias("random"), "_group")).alias(
        "largest"
    )
    classes = (
        groups.groupBy("label")
        .agg(largest, F.sum("n").alias("n_owned"))
        .join(quotas, "label")
    )
    # Scale the quotas down when some of a class's rows are in groups assigned under another class.
    n_train, n_val = (
        F.col(name) * (F.col("n_owned") / F.col("n")) for name in ("n_train", "n_val")
    )
    remaining = n_train - F.col("largest.n")
    cutoffs = remaining.alias("train_end"), (
        F.greatest(remaining, remaining / 2) + n_val
    ).alias("val_end")
    bounds = materialize(classes.select("label", "largest._group", *cutoffs))

    others = groups.join(bounds, "_group", "left_anti")
    ranked = rank_in_random_order(
        others,
        "label",
        "_group",
        random_key,
        "n_before",
        bounds.drop("_group"),
        weight="n",
    )
    middle = F.col("n_before") + F.col("n") / 2
    split_name = (
        F.when(middle < F.col("train_end"), "train")
        .when(middle < F.col("val_end"), "val")
        .otherwise("test")
    )
    return ranked.select("_group", split_name.alias("split_name")).union(
        bounds.select("_group", F.lit("train"))
    )


def _quota_report(assignments: DataFrame, quotas: DataFrame) -> DataFrame:
    target = quotas.unpivot(
        "label",
        [F.col(f"n_{name}").alias(name) for name in SPLIT_NAMES],
        "split_name",
        "quota",
    )
    actual = assignments.groupBy("label", "split_name").agg(
        F.count("*").alias("n_groups"), F.sum("n").alias("n_rows")
    )
    report = actual.join(target, ["label", "split_name"], "right").fillna(
        0, ["n_groups", "n_rows"]
    )
    return report.withColumn("quota_error", F.col("n_rows") - F.col("quota"))
