"""Queries over a classifier's stored outputs. Each evaluation is keyed by run, epoch and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanprep.operators import evaluation, roc
from scanprep.operators.evaluation import EVALUATION_KEYS
from scanprep.plans import evaluation as jobs
from scanprep.queries import study
from scanprep.queries.study import NUM_CLASSES
from scanprep.session import scratch_folder
from scanprep.sources.tables import load_table


def decode_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities, predicted class and one-hot encoded true label for each valid row."""
    valid_df = evaluation.filter_valid_predictions(
        _load_model_outputs(spark, data_dir), NUM_CLASSES
    )
    decoded_df = evaluation.one_hot(evaluation.decode_logits(valid_df), NUM_CLASSES)
    return decoded_df.select(
        "filename", *EVALUATION_KEYS, "y_true", "y_pred", "probs", "one_hot"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dense confusion matrix for each evaluation, with class names, rates and captions."""
    classes = study.classes(spark, data_dir)
    return evaluation.confusion_matrix(
        _compute_confusion_cells(spark, data_dir), classes, EVALUATION_KEYS
    )


def per_class_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest counts and metrics per evaluation and class."""
    counts = evaluation.one_vs_rest_counts(
        _compute_confusion_cells(spark, data_dir), NUM_CLASSES, EVALUATION_KEYS
    )
    return evaluation.add_classification_metrics(counts)


def accuracy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact-match, Hamming and sample accuracy, plus the distinct predicted classes, per evaluation."""
    return evaluation.accuracy_scores(
        _compute_confusion_cells(spark, data_dir), NUM_CLASSES, EVALUATION_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per evaluation and class."""
    return roc.roc_auc(
        _load_model_outputs(spark, data_dir), NUM_CLASSES, EVALUATION_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate ROC AUC per evaluation and class."""
    return roc.approx_roc_auc(
        _load_model_outputs(spark, data_dir), NUM_CLASSES, EVALUATION_KEYS
    )


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation cross-entropy loss per run and epoch."""
    return evaluation.loss_history(_compute_confusion_cells(spark, data_dir))


def best_epoch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best checkpoint by validation accuracy and report its test metrics."""
    return evaluation.best_epochs(_compute_confusion_cells(spark, data_dir))


def accuracy_by_eye(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by eye laterality for each evaluation."""
    catalog_df = study.catalog(spark, data_dir)
    return evaluation.accuracy_by_eye(
        _load_model_outputs(spark, data_dir), catalog_df, NUM_CLASSES, EVALUATION_KEYS
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full metrics report for each evaluation."""
    outputs_path = study.location(data_dir, "model_outputs")
    return jobs.evaluate_predictions(
        spark, outputs_path, NUM_CLASSES, scratch_folder(spark, "task")
    )


def patient_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scan-level predictions into one predicted diagnosis per evaluation and patient."""
    outputs_path, catalog_path = (
        study.location(data_dir, table) for table in ("model_outputs", "scan_catalog")
    )
    return jobs.predict_patients(
        spark,
        outputs_path,
        catalog_path,
        NUM_CLASSES,
        scratch_folder(spark, "patients"),
    )


def _load_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_outputs")


def _compute_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_cells(
        _load_model_outputs(spark, data_dir), NUM_CLASSES, EVALUATION_KEYS
    )
