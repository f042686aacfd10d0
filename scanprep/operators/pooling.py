"""Aggregate scan-level predictions into one prediction per patient, since a diagnosis applies to the patient."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.functions import logits
from scanprep.functions.numbers import total
from scanprep.operators.joins import join_reports

# Means below this threshold are set to 0, since whether they underflow depends on the summation order.
MIN_PROBABILITY = 1e-300


def pool_files(
    predictions: DataFrame, catalog: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate predictions to one row per evaluation and file.

    ``n_rows`` counts all rows and ``n_sound`` the valid rows, which have finite logits. ``probabilities`` is the
    mean over the valid rows, and ``truths`` is a multi-hot vector of their true classes. ``patient_id`` comes from
    the file's first catalog row, and is null if it is empty or the file is not in the catalog.
    Both sides are aggregated to one row per file before the join, so no file or patient can cause skew.
    """
    is_valid = logits.are_finite("logits", num_classes)
    masked = predictions.select(
        *by,
        "filename",
        *(F.when(is_valid, F.col(c)).alias(c) for c in ("logits", "y_true")),
    )
    softmax_terms = logits.with_softmax_terms(masked, "logits")
    classes = range(num_classes)
    files = softmax_terms.groupBy(*by, "filename").agg(
        F.count("*").alias("n_rows"),
        F.count("_mass").alias("n_sound"),
        F.array(
            *(F.avg(F.get("_weights", index) / F.col("_mass")) for index in classes)
        ).alias("probabilities"),
        F.array(
            *(F.max(F.col("y_true").eqNullSafe(index).cast("int")) for index in classes)
        ).alias("truths"),
    )
    first_patient_id = F.nullif(F.min_by("patient_id", "row_id"), F.lit("")).alias(
        "patient_id"
    )
    return files.join(
        catalog.groupBy("filename").agg(first_patient_id), "filename", "left"
    )


def pool_patients(
    files: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Average the file probabilities per evaluation and patient, and predict the most probable class.

    Files are weighted equally. ``y_true`` is the most common true class across the files, or null if none has one.
    Ties resolve to the lowest class index. Partial aggregation runs before the shuffle, so a hot key, such as a
    default id on a third of the files, does not cause skew.
    """

    def mean_probability(index: int) -> Column:
        probability = F.avg(F.get("probabilities", index))
        return F.when(probability >= MIN_PROBABILITY, probability).otherwise(0.0)

    patients = (
        files.where(_is_poolable())
        .groupBy(*by, "patient_id")
        .agg(
            F.count("*").alias("n_files"),
            F.array(*map(mean_probability, range(num_classes))).alias("probabilities"),
            F.array(
                *(F.sum(F.get("truths", index)) for index in range(num_classes))
            ).alias("votes"),
        )
    )
    prediction_cols = {
        "y_pred": logits.predicted_class("probabilities"),
        "confidence": F.array_max("probabilities"),
        "y_true": F.when(F.array_max("votes") > 0, logits.predicted_class("votes")),
    }
    return patients.withColumns(prediction_cols).drop("votes")


def patient_accuracy(
    files: DataFrame, patients: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each evaluation's accuracy over labelled patients, with counts of used and excluded rows."""
    n_used = total(F.when(_is_poolable(), F.col("n_sound")))
    row_counts = files.groupBy(*by).agg(
        n_used.alias("n_used"), (total("n_rows") - n_used).alias("n_left_out")
    )
    metrics = patients.groupBy(*by).agg(
        F.count("*").alias("n_patients"),
        F.count("y_true").alias("n_judged"),
        F.avg((F.col("y_pred") == F.col("y_true")).cast("int")).alias("accuracy"),
    )
    return join_reports([metrics, row_counts], by).fillna(0, ["n_patients", "n_judged"])


def _is_poolable() -> Column:
    return (F.col("n_sound") > 0) & F.isnotnull("patient_id")
