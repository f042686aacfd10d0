"""Queries over the diagnosis sheet and its join with the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanprep.functions.scans import is_oct_image
from scanprep.operators import coverage, labels, splits
from scanprep.plans.labels import merge_deliveries, store_master_sheet
from scanprep.queries import study
from scanprep.session import materialize, scratch_folder
from scanprep.sources.tables import load_table


def parse_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the diagnosis sheet into patient, disease and subdiscipline, flagging malformed lines."""
    return labels.parse_labels(load_table(spark, data_dir, "label_lines")).drop("raw")


def label_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank disease labels by frequency."""
    return labels.label_frequencies(study.diagnoses(spark, data_dir))


def multi_diagnosis_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with multiple records, along with their diagnoses in sheet order."""
    return labels.multi_label_groups(
        labels.filter_valid_patient_ids(study.diagnoses(spark, data_dir))
    )


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog row to all diagnoses for its patient."""
    catalog_df = study.catalog(spark, data_dir).drop("sop_class_uid")
    joined_df = labels.join_labels(
        catalog_df, study.diagnoses(spark, data_dir).drop("subdiscipline")
    )
    return joined_df.select(
        "label_seq",
        "row_id",
        "patient_id",
        "label",
        "filename",
        "modality",
        "laterality",
    )


def first_label_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each OCT file with its patient's first diagnosis."""
    oct_df = (
        study.catalog(spark, data_dir)
        .where(is_oct_image())
        .select("filename", "row_id", "patient_id", "laterality")
    )
    labelled_df = labels.first_label_per_file(
        oct_df, study.diagnoses(spark, data_dir).drop("subdiscipline")
    )
    return labelled_df.select(*oct_df.columns, "label_seq", "label")


def class_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which classes meet the minimum OCT file count and what other thresholds would retain."""
    return splits.class_support(first_label_per_file(spark, data_dir))


def supported_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled OCT files whose class meets the minimum support for splitting."""
    return splits.filter_min_support(materialize(first_label_per_file(spark, data_dir)))


def label_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match coverage on both sides of the catalog-diagnosis join, and the join's fan-out."""
    return coverage.join_coverage(
        study.catalog(spark, data_dir), study.diagnoses(spark, data_dir)
    )


def data_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and duplicate keys for the catalog, audit log, diagnoses and their join."""
    audit_df = load_table(spark, data_dir, "audit_rows")
    return coverage.profile_sources(
        study.catalog(spark, data_dir), audit_df, study.diagnoses(spark, data_dir)
    )


def dataset_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each pipeline step, from the catalog to the pre-split dataset."""
    return coverage.dataset_funnel(
        study.catalog(spark, data_dir), study.diagnoses(spark, data_dir)
    )


def patient_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scanned patient with their assigned label and file counts by scan type and laterality."""
    return coverage.patient_overview(
        study.catalog(spark, data_dir), study.diagnoses(spark, data_dir)
    )


def overridden_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the diagnoses dropped by the first-label rule and the labels that override them."""
    return coverage.overridden_diagnoses(
        study.catalog(spark, data_dir), study.diagnoses(spark, data_dir)
    )


def label_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master sheet's diagnoses, then merge in the delivered workbooks, ordered after the existing rows."""
    output_dir = scratch_folder(spark, "diagnoses")
    store_master_sheet(spark, study.location(data_dir, "label_lines"), output_dir)
    return merge_deliveries(
        spark, study.location(data_dir, "label_workbooks"), output_dir
    )
