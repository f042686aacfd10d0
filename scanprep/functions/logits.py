"""Expressions over an array column that holds one logit per class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOFTMAX_TERMS = ("_peak", "_weights", "_mass")


def is_valid_prediction(logits_col: str, label_col: str, num_classes: int) -> Column:
    """Whether the label is a class index and the logits are ``num_classes`` finite numbers."""
    return F.col(label_col).between(0, num_classes - 1) & are_finite(
        logits_col, num_classes
    )


def are_finite(logits_col: str, num_classes: int) -> Column:
    """Whether the logits are ``num_classes`` finite numbers."""
    # array_contains is null, not false, if it finds nothing in an array that holds a null.
    all_numbers = ~F.array_contains(logits_col, F.lit("NaN").cast("float"))
    return (
        (F.size(logits_col) == num_classes)
        & all_numbers
        & (F.array_max(logits_col) < float("inf"))
        & (F.array_min(logits_col) > float("-inf"))
    )


def predicted_class(logits_col: str) -> Column:
    """The index of the largest logit, the lowest on ties."""
    return (F.array_position(logits_col, F.array_max(logits_col)) - 1).cast("int")


def true_class_rank(logits_col: str, label_col: str) -> Column:
    """The place of the true class, from 1, when classes are ordered by logit, ties to the lower index."""
    label = F.col(label_col).cast("int")
    own = F.get(logits_col, label)
    tied_before = label - F.array_size(
        F.array_remove(F.slice(logits_col, 1, label), own)
    )
    return F.array_position(F.reverse(F.sort_array(logits_col)), own) + tied_before


def with_softmax_terms(df: DataFrame, logits_col: str) -> DataFrame:
    """Add the ``SOFTMAX_TERMS`` that ``softmax`` and ``negative_log_likelihood`` read.

    The largest logit is subtracted before any exponential is taken, so nothing overflows.
    """
    weights = _prevent_inlining(
        "_peak", F.transform(logits_col, lambda logit: F.exp(logit - F.col("_peak")))
    )
    return (
        df.withColumn("_peak", F.array_max(logits_col).cast("double"))
        .withColumn("_weights", weights)
        .withColumn(
            "_mass",
            F.aggregate("_weights", F.lit(0.0), lambda mass, weight: mass + weight),
        )
    )


def softmax() -> Column:
    """The class probabilities as an array of doubles."""
    return _prevent_inlining(
        "_mass", F.transform("_weights", lambda weight: weight / F.col("_mass"))
    )


def negative_log_likelihood(logits_col: str, label_col: str) -> Column:
    """Minus the natural log of the true class's probability; finite however small that is."""
    return (
        F.col("_peak") - F.get(logits_col, F.col(label_col).cast("int")) + F.ln("_mass")
    )


def indicator(class_index: Column, num_classes: int) -> Column:
    """An array of ``num_classes`` integers: 1 at ``class_index`` and 0 elsewhere."""
    before = class_index.cast("int")
    after = (num_classes - 1 - class_index).cast("int")
    return F.concat(
        F.array_repeat(F.lit(0), before),
        F.array(F.lit(1)),
        F.array_repeat(F.lit(0), after),
    )


def _prevent_inlining(name: str, with_lambda: Column) -> Column:
    """Name a column outside the lambda too. One that is used once is inlined and recomputed per element."""
    return F.when(F.isnotnull(name), with_lambda)
