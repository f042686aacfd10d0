"""Queries that create dataset splits or summarise the splits of a release."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.operators import balance, sampling, splits, tree
from scanprep.plans import dataset
from scanprep.queries import study
from scanprep.session import materialize, run_concurrently, scratch_folder
from scanprep.sinks.tables import write_splits
from scanprep.sources.tables import load_table, read_splits


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled OCT dataset with train, val and test splits."""
    catalog_path, labels_path = (
        study.location(data_dir, table) for table in ("scan_catalog", "label_lines")
    )
    splits_df = dataset.prepare_dataset(
        spark, catalog_path, labels_path, scratch_folder(spark, "dataset")
    )
    return splits_df.select(
        "filename", "patient_id", "label", "subdiscipline", "laterality", "split_name"
    )


def split_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled OCT dataset with no patient overlap between splits."""
    catalog_path, labels_path = (
        study.location(data_dir, table) for table in ("scan_catalog", "label_lines")
    )
    splits_df = dataset.split_by_patient(
        spark, catalog_path, labels_path, scratch_folder(spark, "dataset")
    )
    return splits_df.select(
        "filename", "patient_id", "label", "subdiscipline", "laterality", "split_name"
    )


def dataset_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the photograph and OCT datasets and count the files per label in each written split."""
    output_dir = scratch_folder(spark, "datasets")
    diagnoses = dataset.store_labels(
        load_table(spark, data_dir, "label_lines"), output_dir
    )

    def build_and_count(route: str) -> DataFrame:
        scans = dataset.filter_by_route(study.catalog(spark, data_dir), route)
        dataset.release_dataset(
            dataset.label_scans(scans, diagnoses), f"{output_dir}/{route}"
        )
        counts = dataset.split_counts(spark, f"{output_dir}/{route}/splits")
        return counts.select(
            F.lit(route).alias("dataset"),
            "label",
            "split_name",
            F.col("n").alias("n_files"),
        )

    build_jobs = [partial(build_and_count, route) for route in dataset.DATASET_ROUTES]
    return reduce(DataFrame.union, run_concurrently(spark, build_jobs))


def split_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rare-class filter and stratified split to the documents table, using language as the label."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "lang")
    return splits.stratified_split(
        documents, "lang", "doc_id", min_samples=splits.MIN_SAMPLES
    )


def split_folder_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the release as one CSV output per split and read the directory back as a single DataFrame."""
    output_dir = scratch_folder(spark, "splits")
    write_splits(load_table(spark, data_dir, "split_rows"), output_dir)
    return read_splits(spark, output_dir)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the release's rows, files, patients and classes per split and overall."""
    return balance.split_summary(load_table(spark, data_dir, "split_rows"))


def class_split_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the release's per-class row counts into train, val and test columns."""
    return balance.class_split_matrix(load_table(spark, data_dir, "split_rows"))


def image_coverage_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the release's files have an extracted image, by split and class."""
    splits_df = load_table(spark, data_dir, "split_rows")
    return tree.image_coverage(
        splits_df, study.extracted_images(spark, data_dir), study.IMAGE_FORMAT
    )


def sample_per_class(
    spark: SparkSession,
    data_dir: str,
    n: int = 3,
    class_range: tuple[int, int] | None = (2, 15),
) -> DataFrame:
    """Randomly sample ``n`` files from each class in ``class_range`` that has enough files."""
    files = _labelled_files(load_table(spark, data_dir, "split_rows"))
    sampled_df = sampling.sample_per_class(files, "label", "filename", n, class_range)
    return sampled_df.select("label", "draw", "class_index", "filename")


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the training split so that every class has the same number of rows."""
    train_df = load_table(spark, data_dir, "split_rows").where(
        F.col("split_name") == "train"
    )
    sampled_df = sampling.balanced_sample(
        materialize(_labelled_files(train_df)), "label", "filename"
    )
    return sampled_df.select("label", "draw", "filename")


def _labelled_files(df: DataFrame) -> DataFrame:
    return df.select("label", "filename").dropna().distinct()
