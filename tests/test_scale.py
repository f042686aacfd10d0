"""Tests that the scalable operators match their naive equivalents and avoid partition skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scanprep.functions.numbers import seeded_hash
from scanprep.operators import ordering
from scanprep.operators.balance import split_summary
from scanprep.operators.joins import join_skewed
from scanprep.operators.profiling import code_frequencies
from scanprep.operators.sketches import approx_key_profile, frequent_values
from scanprep.operators.splits import class_support
from scanprep.queries import archive, catalog, catalog_sql, evaluation, labels
from scanprep.sources.tables import create_small_table
from tests.support.checks import (
    assert_same_rows,
    plan_of,
    collect_rows,
    run_sql,
    settings_changed,
)


@pytest.fixture
def skewed(spark):
    """Return 12,000 rows, of which half share one hot key and a few have a null key."""
    key = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 97 != 0, (F.col("id") % 3000).cast("string")
    )
    return spark.range(0, 12_000, 1, 4).select(key.alias("key"), "id")


def max_partition_fraction(df):
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcast, how):
    right = create_small_table(
        spark,
        [("hot", 1), ("hot", 2), ("5", 3), ("absent", 4), (None, 5)],
        "key string, value int",
    )
    salted = join_skewed(skewed, right, "key", how)
    assert "_salt" in plan_of(salted)
    assert_same_rows(salted, skewed.join(right, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(skewed, no_broadcast):
    counts = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(counts, "key")) > 0.5
    assert max_partition_fraction(join_skewed(skewed, counts, "key")) < 0.35


def test_hot_key_detection_uses_left_keys_without_evaluating_input(
    skewed, no_broadcast
):
    counts = skewed.groupBy("key").count()
    fails_if_evaluated = skewed.where(F.isnull(F.assert_true(F.col("id") < 0)))
    assert "_salt" in plan_of(
        join_skewed(fails_if_evaluated, counts, "key", left_keys=skewed)
    )


def test_aqe_splits_skewed_partition_on_right_side(spark, skewed, no_broadcast):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    left = create_small_table(spark, zip(["hot", *map(str, range(3000))]), "key string")
    with settings_changed(spark, low_skew_thresholds):
        joined = join_skewed(left, skewed, "key")
        assert len(
            joined.collect()
        ) == skewed.dropna().count() and "skew=true" in plan_of(joined)


def test_small_side_is_broadcast_without_salt(spark, skewed):
    plan = plan_of(
        join_skewed(skewed, create_small_table(spark, [("hot",)], "key string"), "key")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("n_rows", [None, 12_000])
def test_row_numbers_and_running_totals_match_global_window(
    skewed, no_broadcast, n_rows
):
    order = [F.desc("key"), "id"]
    window = Window.orderBy(*order)
    numbered = ordering.number_rows(skewed, order, "n", start=1, n_rows=n_rows)
    assert_same_rows(numbered, skewed.withColumn("n", F.row_number().over(window)))
    expected = skewed.select(
        "*", F.sum("id").over(window) - F.col("id"), F.lit(sum(range(12_000)))
    )
    assert_same_rows(ordering.running_totals(skewed, order, ["id"], n_rows), expected)
    assert n_rows or max_partition_fraction(numbered) < 0.4


def test_blockwise_ranking_matches_partitioned_window(skewed, no_broadcast):
    df = skewed.dropna()
    sort_key = seeded_hash(1, "test", "id")
    ranked = ordering.rank_in_random_order(
        df, "key", "id", sort_key, "rank", df.select("key").distinct()
    )
    expected_rank = F.row_number().over(Window.partitionBy("key").orderBy(sort_key)) - 1
    assert_same_rows(ranked, df.withColumn("rank", expected_rank))
    assert max_partition_fraction(ranked) < 0.4


def test_first_per_key_uses_partial_aggregation(skewed):
    last = ordering.first_per_key(skewed, ["key"], [ordering.descending_key("id")])
    assert "partial_min_by" in plan_of(last)
    assert_same_rows(last, skewed.groupBy("key").max("id"))


def test_code_frequency_ranking_is_distributed_across_tasks(
    skewed, no_broadcast, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_ROWS_FOR_ONE_TASK", 100)
    ranked = code_frequencies(
        skewed.withColumn("id", F.col("id").cast("string")), ["key", "id"]
    )
    expected_rank = F.row_number().over(
        Window.partitionBy("field").orderBy(F.desc("n"), "value")
    )
    assert_same_rows(ranked, ranked.withColumn("position", expected_rank))
    assert "Window" not in plan_of(ranked) and max_partition_fraction(ranked) < 0.4


def test_class_support_does_not_force_broadcast(skewed, no_broadcast):
    assert "Broadcast" not in plan_of(class_support(skewed, "key"))


def test_split_summary_returns_total_row_for_empty_input(spark):
    empty = create_small_table(
        spark, [], "split_name string, filename string, patient_id string, label string"
    )
    assert collect_rows(split_summary(empty)) == [(None, 0, None, 0, 0, 0)]


def test_approx_roc_auc_is_within_tolerance(spark, study):
    exact = evaluation.roc_auc(spark, study).drop("macro_auc")
    assert_same_rows(evaluation.approx_roc_auc(spark, study), exact, tolerance=0.005)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        F.when(F.col("id") % 50 == 0, -1)
        .when(F.col("id") % 250 == 1, -2)
        .otherwise(F.col("id"))
    )
    [(value, estimate, total)] = frequent_values(
        spark.range(0, 200_000, 1, 4), key, 0.01
    ).collect()
    assert (value, total) == (-1, 200_000) and abs(estimate - 4_000) <= 400


def test_salted_join_handles_empty_input(skewed, no_broadcast):
    assert join_skewed(skewed.where("id < 0"), skewed, "key").isEmpty()


def test_approx_distinct_counts_for_large_groups(spark):
    df = spark.range(300_000).select(
        (F.col("id") % 2).alias("group"), (F.col("id") % 100_000).alias("key")
    )
    estimates = {
        row.group: row.approx_key
        for row in approx_key_profile(df, "group", ["key"]).collect()
    }
    assert estimates == pytest.approx({0: 50_000, 1: 50_000, None: 100_000}, rel=0.03)


def test_catalog_estimates_are_within_tolerance(spark, study):
    exact = {
        modality: counts
        for modality, *counts in collect_rows(
            run_sql(catalog_sql.EXACT_KEY_PROFILE, study)
        )
    }
    estimated = collect_rows(catalog.approx_key_profile(spark, study))
    assert len(estimated) == len(exact)
    for modality, n_rows, *distinct_counts in estimated:
        assert n_rows == exact[modality][0] and distinct_counts == pytest.approx(
            exact[modality][1:], rel=0.05
        )

    row_counts = dict(collect_rows(run_sql(catalog_sql.EXACT_PATIENT_ROWS, study)))
    n = sum(row_counts.values())
    frequent = collect_rows(catalog.approx_frequent_patients(spark, study))
    assert {patient for patient, count in row_counts.items() if count > 0.002 * n} <= {
        row[0] for row in frequent
    }
    for patient, estimate, total in frequent:
        assert (
            total == n
            and abs(estimate - row_counts[patient]) <= 0.001 * n <= row_counts[patient]
        )


def test_predicate_pushdown_and_column_pruning(spark, sample_study):
    with settings_changed(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        label_plan = plan_of(labels.first_label_per_file(spark, sample_study))
        assert "EqualTo(modality,OPT)" in label_plan and "Arrow" not in label_plan
        assert "content" not in plan_of(archive.allowlist_filter(spark, sample_study))
