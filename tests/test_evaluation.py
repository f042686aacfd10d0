import numpy as np
import pytest
from pyspark.sql import functions as F

from scanprep.operators import evaluation
from scanprep.sources.tables import read_table, create_small_table
from tests.support.checks import assert_same_rows

PREDICTIONS_SCHEMA = "y_true int, logits array<double>"


def predictions(spark, labels, logits):
    return create_small_table(
        spark, zip(labels, np.asarray(logits, float).tolist()), PREDICTIONS_SCHEMA
    )


def test_confusion_matrix_matches_known_values(spark):
    cells_df = evaluation.confusion_cells(
        predictions(spark, [0, 0, 1, 1, 2, 2], np.eye(4)[[0, 1, 1, 1, 0, 2]]), 4
    )
    matrix = sorted(evaluation.confusion_matrix(cells_df, "abcd").collect())
    assert [cell.n for cell in matrix] == [
        1,
        1,
        0,
        0,
        0,
        2,
        0,
        0,
        1,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert matrix[1] == (0, 1, "a", "b", 1, 0.5, "1 (50.0%)") and matrix[15][4:] == (
        0,
        0,
        "0 (0.0%)",
    )
    expected_counts = [
        (0, 1, 1, 1, 3),
        (1, 2, 1, 0, 3),
        (2, 1, 0, 1, 4),
        (3, 0, 0, 0, 6),
    ]
    assert_same_rows(evaluation.one_vs_rest_counts(cells_df, 4), expected_counts)
    assert_same_rows(
        evaluation.accuracy_scores(cells_df, 4),
        [(6, 4 / 6, 2 / 6, 4 / 6, 4 / 6, [0, 1, 2])],
    )


def test_metrics_do_not_overflow_on_large_counts(spark):
    rows = [(3 * n, n, n, 5 * n) for n in (1, 10**17)]
    counts_df = create_small_table(
        spark, rows, "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    small_row, large_row = (
        evaluation.add_classification_metrics(counts_df)
        .select(*evaluation.METRICS)
        .collect()
    )
    assert small_row.mcc == pytest.approx(14 / 24) and tuple(
        large_row
    ) == pytest.approx(tuple(small_row))


def test_multilabel_sample_accuracy(spark):
    df = create_small_table(
        spark,
        [([1, 1, 0], [0, 1, 1]), ([0, 0, 0], [0, 0, 0])],
        "t array<int>, p array<int>",
    )
    assert_same_rows(
        df.select(evaluation.sample_accuracy(F.col("t"), F.col("p"))),
        [(1 / 3,), (1.0,)],
    )
