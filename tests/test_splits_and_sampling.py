from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanprep.operators import ordering, splits
from scanprep.queries import datasets, datasets_sql
from scanprep.sources.tables import create_small_table
from tests.support import brute_force as brute
from tests.support.checks import (
    assert_same_rows,
    collect_rows,
    run_sql,
    settings_changed,
)

RATIO_CHOICES = [
    (0.7, 0.15, 0.15),
    (0.7, 0.2, 0.1),
    (0.5, 0.5, 0),
    (0, 0.25, 0.75),
    (1, 0, 0),
]


def make_labelled_table(spark, class_sizes):
    rows = [
        (label, f"{label}-{i}") for label, n in class_sizes.items() for i in range(n)
    ]
    return create_small_table(spark, rows, "label string, key string")


def collect_quotas(spark, class_sizes, ratios=splits.RATIOS):
    quotas_df = splits.split_quotas(
        create_small_table(spark, class_sizes.items(), "label string, n bigint"),
        ratios=ratios,
    )
    return {label: tuple(counts) for label, _, *counts in quotas_df.collect()}


def counts_per_split(label_split_pairs):
    counts = Counter(label_split_pairs)
    return {
        label: tuple(counts[label, split_name] for split_name in splits.SPLIT_NAMES)
        for label, _ in counts
    }


def test_stratified_split_matches_known_counts(spark, awkward_study):
    rows = datasets.split_labelled_table(spark, awkward_study).collect()
    assert sorted(row.doc_id for row in rows) == list(range(100))
    assert counts_per_split(row[1:] for row in rows) == {
        "a": (41, 9, 10),
        "b": (28, 6, 6),
    }


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("aAé😀", min_size=1, max_size=2),
        st.integers(1, 9) | st.integers(1, 10**13),
        min_size=1,
    ),
    st.sampled_from(RATIO_CHOICES),
)
def test_quotas_follow_largest_remainder_method(spark, class_sizes, ratios):
    assert collect_quotas(spark, class_sizes, ratios) == brute.quotas(
        class_sizes, ratios
    )


def test_quotas_when_class_count_exceeds_single_task_limit(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_ROWS_FOR_ONE_TASK", 10)
    class_sizes = {f"class {i}": 30 + i % 7 for i in range(300)}
    assert collect_quotas(spark, class_sizes) == brute.quotas(class_sizes)


def test_split_depends_on_seed_but_not_partitioning(spark):
    labelled_df = make_labelled_table(spark, {"a": 200, "b": 50})
    baseline_rows = set(splits.stratified_split(labelled_df, "label", "key").collect())
    with settings_changed(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert (
            set(
                splits.stratified_split(
                    labelled_df.repartition(3), "label", "key"
                ).collect()
            )
            == baseline_rows
        )
    assert (
        set(splits.stratified_split(labelled_df, "label", "key", seed=1).collect())
        != baseline_rows
    )


def test_split_supports_integer_labels(spark):
    split_df = splits.stratified_split(
        spark.range(100).withColumn("y", (F.col("id") >= 60).cast("int")), "y", "id"
    )
    assert counts_per_split(collect_rows(split_df.select("y", "split_name"))) == {
        0: (41, 9, 10),
        1: (28, 6, 6),
    }


@pytest.mark.parametrize("ratios", [(0.7, 0.2, 0.2), (1.1, 0, -0.1), (0.5, 0.5)])
def test_split_rejects_invalid_ratios(spark, ratios):
    with pytest.raises(ValueError, match="sum to 1"):
        splits.stratified_split(
            make_labelled_table(spark, {"a": 1}), "label", "key", ratios
        )


def test_filter_min_support_drops_rare_and_missing_labels(spark):
    filtered_df = splits.filter_min_support(
        make_labelled_table(spark, {"a": 29, "b": 30, "c": 31, None: 40, "": 40})
    )
    assert Counter(row.label for row in filtered_df.collect()) == {"b": 30, "c": 31}


def test_prepared_dataset_matches_split_quotas(spark, study):
    rows = datasets.prepare_dataset(spark, study).collect()
    assert_same_rows(
        [row[:5] for row in rows], run_sql(datasets_sql.DATASET_FILES, study)
    )
    class_sizes = Counter(row.label for row in rows)
    assert counts_per_split(
        (row.label, row.split_name) for row in rows
    ) == brute.quotas(class_sizes)


def test_sample_per_class(spark, study):
    label_file_pairs = {
        (row["label"], row["filename"])
        for row in brute.table(study, "split_rows")
        if row["label"] is not None
    }
    class_sizes = sorted(Counter(label for label, _ in label_file_pairs).items())
    rows = datasets.sample_per_class(spark, study).collect()
    expected = [
        (label, draw, i)
        for i, (label, n) in enumerate(class_sizes)
        if 2 <= i <= 15 and n >= 3
        for draw in range(3)
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert len({(row.label, row.filename) for row in rows} & label_file_pairs) == len(
        rows
    )


def test_balanced_sample(spark, study):
    train_rows = [
        row for row in brute.table(study, "split_rows") if row["split_name"] == "train"
    ]
    label_file_pairs = {
        (row["label"], row["filename"])
        for row in train_rows
        if row["label"] is not None
    }
    class_sizes = Counter(label for label, _ in label_file_pairs)
    quota = len(label_file_pairs) // len(class_sizes)
    rows = datasets.balanced_sample(spark, study).collect()
    assert sorted(row[:2] for row in rows) == [
        (label, draw) for label in sorted(class_sizes) for draw in range(quota)
    ]
    sample_counts = Counter((row.label, row.filename) for row in rows)
    assert sample_counts.keys() <= label_file_pairs and all(
        abs(sample_counts[pair] - quota / class_sizes[pair[0]]) < 1
        for pair in label_file_pairs
    )
