"""Jobs that build labelled dataset splits, report on them and organize their images."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep import schemas
from scanprep.functions import scans
from scanprep.functions.names import base_name
from scanprep.operators import balance, tree
from scanprep.operators.group_splits import (
    leaked_shares,
    split_by_group,
    find_split_leakage,
)
from scanprep.operators.labels import (
    DIAGNOSIS_COLUMNS,
    select_valid_diagnoses,
    first_label_per_file,
    malformed_records,
    parse_labels,
)
from scanprep.operators.splits import (
    MIN_SAMPLES,
    RATIOS,
    SEED,
    SPLIT_NAMES,
    validate_ratios,
    stratified_split,
)
from scanprep.session import materialize, run_concurrently
from scanprep.sinks.tables import write_splits, write_table, write_tables
from scanprep.sources.tables import (
    find_tables,
    read_input,
    read_named_tables,
    read_splits,
)

DATASET_ROUTES = {"op": scans.is_photograph, "opt_image": scans.is_oct_image}


def prepare_dataset(
    spark: SparkSession,
    catalog: str,
    labels: str,
    out: str,
    route: str = "opt_image",
    ratios: Sequence[float] = RATIOS,
    min_samples: int = MIN_SAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Label the scans of one route with their diagnoses and split them into train, val and test.

    ``labels`` contains either raw sheet lines (``label_seq`` and ``raw``) or parsed diagnoses. For CSV input
    without ``label_seq``, row order is used instead. Writes the CSV tables ``splits`` and ``report`` (row, patient
    and class counts per split). For raw input, also writes the parsed ``labels`` and ``malformed_lines``.
    Returns the rows with their split assignments.
    """
    validate_ratios(ratios)
    return release_dataset(
        _load_labelled_scans(spark, catalog, labels, out, route),
        out,
        ratios,
        min_samples,
        seed,
    )


def split_by_patient(
    spark: SparkSession,
    catalog: str,
    labels: str,
    out: str,
    route: str = "opt_image",
    group_col: str = "patient_id",
    ratios: Sequence[float] = RATIOS,
    min_samples: int = MIN_SAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Build the same dataset as ``prepare_dataset``, but keep each patient in one split to prevent data leakage.

    No files are dropped to meet the class quotas, so these are approximate; see ``split_by_group``. Writes the same
    tables, except that ``report`` contains the patient count, file count, quota and quota error per label and split.
    Returns the rows with their split assignments.
    """
    validate_ratios(ratios)
    labelled_df = _load_labelled_scans(spark, catalog, labels, out, route)
    df, report_df = split_by_group(
        labelled_df, "label", group_col, ratios, seed, min_samples
    )
    splits_df = materialize(df)
    report_df = report_df.withColumnsRenamed(
        {"n_groups": "n_patients", "n_rows": "n_files"}
    )
    writes = [
        partial(write_splits, splits_df, f"{out}/splits"),
        partial(write_table, report_df, f"{out}/report"),
    ]
    run_concurrently(spark, writes)
    return splits_df


def leakage_report(spark: SparkSession, splits: str, out: str) -> DataFrame:
    """Find patients and scans that appear in multiple split files, which inflates validation and test scores.

    Writes the CSV tables ``leaks`` and ``leaked_shares`` (the fraction of val and test rows whose patient or file
    also appears in train). Returns the leaks; see ``find_split_leakage``.
    """
    paths = list(find_tables(spark, splits, "split_name").values())
    schema = "filename string, patient_id string"
    df = materialize(
        read_named_tables(
            spark, paths, "split_name", schema, required=["filename"], keep_empty=True
        )
    )
    entity_keys = {"patient": F.col("patient_id"), "file": base_name("filename")}
    leaks_df = materialize(find_split_leakage(df, entity_keys))
    serialized_df = leaks_df.withColumn("splits", F.to_json("splits"))
    write_tables(
        out, leaks=serialized_df, leaked_shares=leaked_shares(df, leaks_df, entity_keys)
    )
    return leaks_df


def split_table(
    spark: SparkSession,
    table: str,
    label_col: str,
    key: str,
    out: str,
    ratios: Sequence[float] = RATIOS,
    min_samples: int = MIN_SAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Drop rare classes from any labelled table with a unique key, then apply a stratified split.

    Writes ``splits`` and ``report`` as CSV and returns the rows with their split assignments.
    """
    return release_dataset(
        read_input(spark, table), out, ratios, min_samples, seed, label_col, key
    )


def filter_by_route(catalog: DataFrame, route: str) -> DataFrame:
    if route not in DATASET_ROUTES:
        raise ValueError(
            f"A dataset is made of one of the routes {list(DATASET_ROUTES)}, not {route!r}."
        )
    return catalog.where(DATASET_ROUTES[route]())


def store_labels(lines_df: DataFrame, out: str) -> DataFrame:
    """Parse the raw lines once, write ``labels`` and ``malformed_lines``, and return the valid diagnoses."""
    parsed_df = parse_labels(lines_df.select("label_seq", "raw"))
    parsed_df = materialize(
        parsed_df.withColumn("raw", F.when(~F.col("ok"), F.col("raw")))
    )
    write_tables(
        out,
        labels=select_valid_diagnoses(parsed_df),
        malformed_lines=malformed_records(parsed_df),
    )
    return select_valid_diagnoses(parsed_df)


def label_scans(catalog: DataFrame, diagnoses_df: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with one row per labelled file, using the split file schema."""
    return materialize(
        first_label_per_file(catalog, diagnoses_df).select(
            schemas.column_names(schemas.SPLIT_FILE)
        )
    )


def release_dataset(
    labelled_df: DataFrame,
    out: str,
    ratios: Sequence[float] = RATIOS,
    min_samples: int = MIN_SAMPLES,
    seed: int = SEED,
    label_col: str = "label",
    key: str = "filename",
) -> DataFrame:
    """Drop rare classes, apply a stratified split, write ``report`` and ``splits``, and return the split dataset."""
    splits_df = materialize(
        stratified_split(labelled_df, label_col, key, ratios, seed, min_samples)
    )
    count_cols = (
        {"n_patients": "patient_id"} if "patient_id" in splits_df.columns else {}
    )
    report_df = balance.split_summary(splits_df, {**count_cols, "n_classes": label_col})
    writes = [
        partial(write_splits, splits_df, f"{out}/splits"),
        partial(write_table, report_df, f"{out}/report"),
    ]
    run_concurrently(labelled_df.sparkSession, writes)
    return splits_df


def split_counts(
    spark: SparkSession, splits: str, label_col: str = "label"
) -> DataFrame:
    """Return the row count ``n`` per class in a folder's train, val and test files, including zero counts."""
    splits_df = read_splits(
        spark, splits, f"`{label_col}` string", label_col=label_col, keep_empty=True
    )
    return balance.unpivot_class_split_matrix(
        balance.class_split_matrix(splits_df, label_col)
    )


def balance_report(
    spark: SparkSession,
    splits: str,
    aliases: str | None = None,
    label_col: str = "label",
) -> DataFrame:
    """Return the label distribution of a folder's train, val and test files, formatted for a stacked chart.

    ``aliases`` is a lookup table that maps ``label`` to ``short_label``.
    """
    splits_df = read_splits(
        spark, splits, f"`{label_col}` string", SPLIT_NAMES, label_col, keep_empty=True
    )
    aliases_df = (
        None
        if aliases is None
        else read_input(spark, aliases).select("label", "short_label")
    )
    return balance.label_distribution(splits_df, label_col, mapping=aliases_df)


def distribution_report(
    spark: SparkSession, splits: str, out: str, label_col: str = "label"
) -> DataFrame:
    """Count rows per class in each split file of a folder and rank the classes by training count.

    Writes ``class_counts`` as CSV with one column per split, and returns one row per class and split.
    """
    split_names = list(find_tables(spark, splits, "split_name") or SPLIT_NAMES)
    splits_df = read_splits(
        spark, splits, f"`{label_col}` string", label_col=label_col, keep_empty=True
    )
    wide_df = balance.rank_classes(
        balance.class_split_matrix(splits_df, label_col, split_names), label_col
    )
    write_tables(out, class_counts=wide_df)
    return balance.unpivot_class_split_matrix(wide_df, split_names).select(
        label_col, "split_name", "n", "class_rank"
    )


def organize_release(
    spark: SparkSession,
    splits: str,
    images: str,
    out: str,
    image_format: str | None = None,
) -> DataFrame:
    """Copy the images listed in a folder's split files into ``out/tree`` as ``split/label/image``.

    Existing files are never deleted, so use a new ``out`` when the splits change. Writes rows whose image was
    not copied to the CSV table ``not_copied``, and any labels too long for a folder name to
    ``tree_folder_names``. Returns the copy status of every row.
    """
    splits_df = read_splits(
        spark, splits, "filename string, label string", keep_empty=True
    )
    copy_status_df = tree.organize_images(
        splits_df, images, f"{out}/tree", image_format
    )
    write_tables(
        out,
        not_copied=copy_status_df.where(F.col("status") != "copied").drop(
            "md5", "target"
        ),
    )
    return copy_status_df


def _load_labelled_scans(
    spark: SparkSession, catalog: str, labels: str, out: str, route: str
) -> DataFrame:
    scans_df = filter_by_route(read_input(spark, catalog), route)
    df = read_input(spark, labels, order_col="label_seq")
    return label_scans(
        scans_df,
        store_labels(df, out) if "raw" in df.columns else df.select(DIAGNOSIS_COLUMNS),
    )
