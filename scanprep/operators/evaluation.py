"""Classification metrics for multiple evaluations at once.

``by`` lists the grouping columns that identify an evaluation, such as run, epoch and split. Predictions
are scanned once by ``confusion_cells``, which yields at most K x K rows per evaluation. All metrics
except ROC AUC are derived from those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions import logits, scans
from scanprep.functions.numbers import floor_div, safe_divide, total
from scanprep.functions.text import format_count_with_percent
from scanprep.operators.joins import join_skewed, join_reports
from scanprep.operators.ordering import fill_gaps, first_per_key

EVALUATION_KEYS = ("run_name", "epoch", "split_name")
TOP_KS = (1, 2)
METRICS = ("accuracy", "sensitivity", "specificity", "precision", "g_mean", "f1", "mcc")


def filter_valid_predictions(
    df: DataFrame,
    num_classes: int,
    logits_col: str = "logits",
    label_col: str = "y_true",
) -> DataFrame:
    """Keep rows whose label is a valid class index and whose logits are ``num_classes`` finite numbers."""
    return df.where(logits.is_valid_prediction(logits_col, label_col, num_classes))


def decode_logits(df: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Add the predicted class ``y_pred`` and the softmax probabilities ``probs`` to valid rows."""
    decoded = {"y_pred": logits.predicted_class(logits_col), "probs": logits.softmax()}
    return (
        logits.with_softmax_terms(df, logits_col)
        .withColumns(decoded)
        .drop(*logits.SOFTMAX_TERMS)
    )


def one_hot(df: DataFrame, num_classes: int, label_col: str = "y_true") -> DataFrame:
    """Add the one-hot encoded label as ``one_hot``."""
    return df.withColumn("one_hot", logits.indicator(F.col(label_col), num_classes))


def confusion_cells(
    df: DataFrame,
    num_classes: int,
    by: Sequence[str] = (),
    logits_col: str = "logits",
    label_col: str = "y_true",
    ks: Sequence[int] = TOP_KS,
    keep_invalid: bool = False,
) -> DataFrame:
    """Aggregate batch or streaming predictions by ``y_true`` and ``y_pred`` into ``n``, ``loss_sum`` and ``hits_at_<k>``.

    Invalid rows are dropped, or counted in a cell with null classes if ``keep_invalid`` is set.
    """
    is_valid = logits.is_valid_prediction(logits_col, label_col, num_classes)
    label = F.col(label_col)
    logit_values = F.col(logits_col)
    if keep_invalid:
        rows = df.select(
            *by,
            F.when(is_valid, label).alias("y_true"),
            F.when(is_valid, logit_values).alias("logits"),
        )
    else:
        rows = df.where(is_valid).select(
            *by, label.alias("y_true"), logit_values.alias("logits")
        )
    scored = logits.with_softmax_terms(rows, "logits").select(
        *by,
        "y_true",
        logits.predicted_class("logits").alias("y_pred"),
        logits.negative_log_likelihood("logits", "y_true").alias("loss"),
        logits.true_class_rank("logits", "y_true").alias("rank"),
    )
    return scored.groupBy(*by, "y_true", "y_pred").agg(
        F.count("*").alias("n"),
        F.sum("loss").alias("loss_sum"),
        *(F.count_if(F.col("rank") <= k).alias(f"hits_at_{k}") for k in ks),
    )


def cross_entropy(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the sample count ``n`` and the mean cross-entropy ``loss``."""
    return cells.groupBy(*by).agg(
        total("n").alias("n"), _mean_per_row("loss_sum").alias("loss")
    )


def topk_accuracy(
    cells: DataFrame, by: Sequence[str] = (), ks: Sequence[int] = TOP_KS
) -> DataFrame:
    """Return ``n`` and ``top<k>``, the fraction of samples whose true class is in the top k predictions."""
    return cells.groupBy(*by).agg(
        total("n").alias("n"),
        *(_mean_per_row(f"hits_at_{k}").alias(f"top{k}") for k in ks),
    )


def confusion_matrix(
    cells: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return all K x K cells with class names, ``n``, ``rate`` (normalized by true class) and ``caption``."""
    num_classes = len(classes)
    indexed = cells.select(
        *by, (F.col("y_true") * num_classes + F.col("y_pred")).alias("cell"), "n"
    )
    y_true = floor_div(F.col("cell"), F.lit(num_classes)).cast("int")
    y_pred = F.col("cell") % num_classes
    dense = fill_gaps(indexed, by, "cell", num_classes * num_classes).withColumns(
        {"y_true": y_true, "y_pred": y_pred}
    )
    dense = dense.withColumn(
        "row_total", F.sum("n").over(Window.partitionBy(*by, "y_true"))
    )
    class_names = F.lit(list(classes))
    n = F.col("n")
    row_total = F.col("row_total")
    return dense.select(
        *by,
        "y_true",
        "y_pred",
        F.get(class_names, "y_true").alias("true_label"),
        F.get(class_names, "y_pred").alias("predicted_label"),
        n,
        safe_divide(n, row_total).alias("rate"),
        format_count_with_percent(n, row_total).alias("caption"),
    )


def flatten_confusion_matrix(
    cells: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Flatten each evaluation's K x K counts into the row-major array ``confusion``, with true classes as rows."""
    flat_index = (F.col("y_true") * num_classes + F.col("y_pred")).cast("int")
    count_map = F.map_from_entries(
        F.collect_list(F.when(flat_index.isNotNull(), F.struct(flat_index, "n")))
    ).alias("seen")
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(num_classes**2 - 1)),
        lambda i: F.zeroifnull(F.col("seen")[i]),
    )
    return cells.groupBy(*by).agg(count_map).select(*by, counts.alias("confusion"))


def one_vs_rest_counts(
    cells: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` for every ``class_index``, including unobserved classes."""
    class_index, n = F.col("class_index"), F.col("n")
    exploded = cells.withColumn(
        "class_index", F.explode(F.array_distinct(F.array("y_true", "y_pred")))
    )
    is_true = F.col("y_true") == class_index
    is_predicted = F.col("y_pred") == class_index
    counts = exploded.groupBy(*by, "class_index").agg(
        total(F.when(is_true & is_predicted, n)).alias("tp"),
        total(F.when(~is_true, n)).alias("fp"),
        total(F.when(~is_predicted, n)).alias("fn"),
    )
    positives = F.col("tp") + F.col("fn")
    n_rows = F.sum(positives).over(Window.partitionBy(*by))
    return fill_gaps(counts, by, "class_index", num_classes).withColumn(
        "tn", n_rows - positives - F.col("fp")
    )


def add_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add the ``METRICS`` columns to one-vs-rest counts. A metric is 0 if its denominator is zero."""
    tp, fp, fn, tn = (F.col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    sensitivity = safe_divide(tp, tp + fn)
    specificity = safe_divide(tn, tn + fp)
    return counts.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            "sensitivity": sensitivity,
            "specificity": specificity,
            "precision": safe_divide(tp, tp + fp),
            "g_mean": F.sqrt(sensitivity * specificity),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
            "mcc": safe_divide(
                tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
            ),
        }
    )


def metric_report(
    cells: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Report loss, top-k accuracy and the macro average of each metric over all classes.

    ``cells`` is read more than once, so materialize it first.
    """
    per_class = add_classification_metrics(one_vs_rest_counts(cells, num_classes, by))
    macro_averages = per_class.groupBy(*by).agg(
        *(F.avg(name).alias(name) for name in METRICS)
    )
    return join_reports(
        [cross_entropy(cells, by), topk_accuracy(cells, by), macro_averages], by
    )


def sample_accuracy(y_true: Column, y_pred: Column) -> Column:
    """Return the intersection over union of two indicator vectors, or 1 if both are all zeros."""
    intersection, union = (
        F.aggregate(
            F.zip_with(y_true, y_pred, lambda t, p: combine(t, p)),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        for combine in (F.least, F.greatest)
    )
    return F.coalesce(F.try_divide(intersection, union), F.lit(1.0))


def accuracy_scores(
    cells: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact-match, Hamming and sample accuracy, and list ``predicted_classes`` in ascending order."""
    y_true = F.col("y_true")
    y_pred = F.col("y_pred")
    n = F.col("n")
    iou = sample_accuracy(
        logits.indicator(y_true, num_classes), logits.indicator(y_pred, num_classes)
    )
    hamming_loss = _mean_per_row(F.when(y_true != y_pred, n).otherwise(0))
    return cells.groupBy(*by).agg(
        total(n).alias("n"),
        _mean_per_row(F.when(y_true == y_pred, n).otherwise(0)).alias(
            "subset_accuracy"
        ),
        hamming_loss.alias("hamming_loss"),
        (1 - hamming_loss).alias("hamming_accuracy"),
        _mean_per_row(iou * n).alias("sample_accuracy"),
        F.sort_array(F.collect_set(y_pred)).alias("predicted_classes"),
    )


def loss_history(cells: DataFrame) -> DataFrame:
    """Return training and validation loss per run and epoch, from cells grouped by ``EVALUATION_KEYS``."""
    splits = ("train", "val")
    losses = cross_entropy(
        cells.where(F.col("split_name").isin(*splits)), EVALUATION_KEYS
    )
    return losses.groupBy("run_name", "epoch").agg(
        *(total(_value_for_split(split, "n")).alias(f"n_{split}") for split in splits),
        *(
            F.max(_value_for_split(split, "loss")).alias(f"{split}_loss")
            for split in splits
        ),
    )


def best_epochs(cells: DataFrame) -> DataFrame:
    """Return each run's best epoch by validation accuracy (earliest on ties), with its test accuracy."""
    accuracies = topk_accuracy(
        cells.where(F.col("split_name").isin("val", "test")), EVALUATION_KEYS
    )
    epochs = accuracies.groupBy("run_name", "epoch").agg(
        F.max(_value_for_split("val", "top1")).alias("val_top1"),
        total(_value_for_split("test", "n")).alias("n_test"),
        *(
            F.max(_value_for_split("test", f"top{k}")).alias(f"test_top{k}")
            for k in TOP_KS
        ),
    )
    return first_per_key(
        epochs.dropna(subset=["val_top1"]), ["run_name"], [-F.col("val_top1"), "epoch"]
    )


def accuracy_by_eye(
    predictions: DataFrame, catalog: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy per ``eye``, using each file's first catalog row, or ``unlisted`` if it has none."""
    # Encode the eye as an integer to allow a hash aggregate; strings would make Spark sort the catalog.
    eyes = F.lit(["left", "right", "other"])
    first_eye_index = F.min_by(
        F.array_position(eyes, scans.eye()).cast("int"), "row_id"
    )
    eye_lookup = catalog.groupBy("filename").agg(
        F.element_at(eyes, first_eye_index).alias("eye")
    )
    is_correct = (logits.predicted_class("logits") == F.col("y_true")).alias("correct")
    scored = filter_valid_predictions(predictions, num_classes).select(
        *by, "filename", is_correct
    )
    with_eye = join_skewed(scored, eye_lookup, "filename", "left").fillna(
        "unlisted", "eye"
    )
    counts = with_eye.groupBy(*by, "eye").agg(
        F.count("*").alias("n"), F.count_if("correct").alias("n_correct")
    )
    return counts.withColumn("accuracy", F.col("n_correct") / F.col("n"))


def _mean_per_row(cell_total: Column | str) -> Column:
    return F.sum(cell_total) / F.sum("n")


def _value_for_split(split_name: str, value_col: str) -> Column:
    return F.when(F.col("split_name") == split_name, F.col(value_col))
