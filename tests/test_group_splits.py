"""Tests for patient-level splits and data leakage reports. All rows are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scanprep.operators.group_splits import split_by_group
from scanprep.operators.splits import RATIOS, SPLIT_NAMES
from scanprep.plans import dataset
from scanprep.queries import datasets, datasets_sql
from scanprep.sources.tables import read_table, create_small_table
from tests.support import brute_force as brute
from tests.support.checks import (
    assert_same_rows,
    collect_rows,
    run_sql,
    settings_changed,
    write_folder,
)


def make_grouped_table(spark, sizes_by_label):
    """Build a DataFrame from a mapping of labels to group sizes."""
    groups = [
        (label, f"{label}{n}", size)
        for label, sizes in sizes_by_label.items()
        for n, size in enumerate(sizes)
    ]
    rows = [(label, group, i) for label, group, size in groups for i in range(size)]
    return create_small_table(spark, rows, "kind string, owner string, n int")


def check_split(rows, ratios=RATIOS):
    """Assert the split invariants on (label, group, split) rows and return the expected report."""
    assert len({(group, split) for _, group, split in rows}) == len(
        {group for _, group, _ in rows}
    )
    sizes = defaultdict(lambda: defaultdict(Counter))
    report = []
    for label, group, split in rows:
        sizes[label][split][group] += 1
    for label, quotas in brute.quotas(
        Counter(label for label, *_ in rows), ratios
    ).items():
        largest, second_largest, *_ = sorted(
            [0, *(n for counts in sizes[label].values() for n in counts.values())],
            reverse=True,
        )
        assert sizes[label]["train"]
        for split, quota in zip(SPLIT_NAMES, quotas):
            counts = sizes[label][split]
            assert abs(counts.total() - quota) <= max(
                second_largest, largest - quotas[0]
            )
            report.append(
                (
                    label,
                    split,
                    len(counts),
                    counts.total(),
                    quota,
                    counts.total() - quota,
                )
            )
    return report


def test_query_keeps_all_files_without_patient_leakage(spark, study):
    rows = collect_rows(datasets.split_by_patient(spark, study))
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(datasets_sql.DATASET_FILES, study)
    )
    check_split([(label, patient, split) for _, patient, label, *_, split in rows])


@pytest.mark.parametrize("ratios", [RATIOS, (0.5, 0.45, 0.05), (0.2, 0, 0.8)])
def test_quota_error_is_bounded_for_skewed_group_sizes(spark, ratios):
    rng = random.Random(str(ratios))
    sizes = {
        f"c{n}-": [
            int(rng.paretovariate(0.9)) % 150 + 1 for _ in range(rng.randint(1, 25))
        ]
        for n in range(120)
    }
    sizes |= {
        "alone": [40],
        "giant": [500, *[1] * 60],
        "twins": [30, 30],
        "singles": [1] * 200,
    }
    splits_df, report = split_by_group(
        make_grouped_table(spark, sizes), "kind", "owner", ratios
    )
    assert_same_rows(
        report,
        check_split(
            collect_rows(splits_df.select("kind", "owner", "split_name")), ratios
        ),
    )


def test_split_depends_on_seed_but_not_partitioning(spark, no_broadcast):
    df = make_grouped_table(spark, {"a": [3, 3, 2, 1] * 20, "b": [5] * 30, "rare": [2]})
    baseline = set(split_by_group(df, "kind", "owner", min_samples=3).rows.collect())
    assert {row.kind for row in baseline} == {"a", "b"}
    with settings_changed(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            set(
                split_by_group(
                    df.repartition(3), "kind", "owner", min_samples=3
                ).rows.collect()
            )
            == baseline
        )
    assert (
        set(split_by_group(df, "kind", "owner", seed=1, min_samples=3).rows.collect())
        != baseline
    )


def test_hot_key_with_multiple_labels_stays_in_one_split_without_partition_skew(
    spark, no_broadcast
):
    group_col = F.when(F.col("id") % 2 == 0, "000").when(
        F.col("id") % 97 != 0, (F.col("id") % 3000).cast("string")
    )
    label_col = F.when(F.col("id") % 101 > 0, F.col("id") % 20 > 0)
    df = spark.range(0, 12_000, 1, 4).select(
        "id", label_col.alias("kind"), group_col.alias("owner")
    )
    splits_df = split_by_group(df, "kind", "owner").rows
    rows = collect_rows(splits_df.select(F.spark_partition_id(), "owner", "split_name"))
    assert len(rows) == df.dropna(subset=["kind"]).count()
    assert len({row[1:] for row in rows}) == len({group for _, group, _ in rows})
    assert max(
        Counter(partition_id for partition_id, *_ in rows).values()
    ) < 0.35 * len(rows)


def test_split_by_patient_output_has_no_leakage(spark, awkward_study, tmp_path):
    table_paths = [
        f"{awkward_study}/{name}.parquet" for name in ("scan_catalog", "label_lines")
    ]
    with pytest.raises(ValueError, match="sum to 1"):
        dataset.split_by_patient(
            spark, *table_paths, str(tmp_path), ratios=(0.7, 0.2, 0.2)
        )
    splits_df = dataset.split_by_patient(
        spark, *table_paths, str(tmp_path), min_samples=5
    )
    schema = "label string, split_name string, n_patients int, n_files int, quota int, quota_error int"
    expected = check_split(
        collect_rows(splits_df.select("label", "patient_id", "split_name"))
    )
    assert_same_rows(read_table(spark, f"{tmp_path}/report", schema), expected)
    assert dataset.leakage_report(spark, f"{tmp_path}/splits", str(tmp_path)).isEmpty()


def test_leakage_report_lists_leaks_and_share_of_affected_rows(
    spark, tmp_path, no_broadcast
):
    lines = {
        "train": "a,1\nb,1\nc,\nc,2",
        "val": "x/a,3\nd,1\ne,01\nf,",
        "test": "b,1\ng,3",
        "old": 'h,""\ng,""',
    }
    files = {
        f"{name}.csv": f"filename,patient_id\n{text}".encode()
        for name, text in lines.items()
    }
    assert sorted(
        collect_rows(
            dataset.leakage_report(
                spark, write_folder(tmp_path / "in", files), str(tmp_path)
            )
        )
    ) == [
        ("file", "a", ["train", "val"], 2, 1, 1, 0),
        ("file", "b", ["test", "train"], 2, 1, 0, 1),
        ("file", "g", ["old", "test"], 2, 0, 0, 1),
        ("patient", "1", ["test", "train", "val"], 4, 2, 1, 1),
        ("patient", "3", ["test", "val"], 2, 0, 1, 1),
    ]
    schema = "split_name string, n_patient_in_train int, n_file_in_train int, leaked_share double"
    assert_same_rows(
        read_table(spark, f"{tmp_path}/leaked_shares", schema),
        [("val", 1, 1, 0.5), ("test", 1, 1, 0.5)],
    )
