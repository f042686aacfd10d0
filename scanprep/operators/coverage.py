"""Join coverage reports for the catalog and diagnoses.

To avoid computing the many-to-many join, diagnoses are aggregated to one row per patient and each
catalog row is weighted by its patient's diagnosis count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions import scans
from scanprep.functions.numbers import zero_if_null, total
from scanprep.operators.joins import join_skewed, join_reports
from scanprep.operators.labels import (
    first_diagnoses,
    join_labels,
    filter_valid_patient_ids,
)
from scanprep.operators.profiling import key_profile
from scanprep.operators.splits import MIN_SAMPLES

FUNNEL_STAGES = (
    "catalog_rows",
    "oct_rows",
    "oct_files",
    "joined_rows",
    "labelled_files",
    "supported_files",
)


def profile_sources(
    catalog: DataFrame, audit: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Count rows, distinct keys and duplicate keys for each ``source`` of the dataset."""
    matches = join_labels(
        catalog.select("patient_id", "filename"), _diagnosis_counts(diagnoses)
    )
    profiles = {
        "catalog_files": key_profile(catalog, ["filename"]),
        "catalog_patients": key_profile(catalog, ["patient_id"]),
        "audit_files": key_profile(audit, ["filename"]),
        "diagnoses": key_profile(diagnoses, ["patient_id"]),
        "joined": key_profile(matches, ["filename"], weight="n_diagnoses"),
    }
    return reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("source"), "*") for name, df in profiles.items()),
    )


def join_coverage(catalog: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return one row with the row counts of both inputs and their join, plus file and patient match counts."""
    joined = join_skewed(
        catalog.select("patient_id", "filename"),
        _diagnosis_counts(diagnoses),
        "patient_id",
        "left",
    )
    per_file = joined.groupBy("filename").agg(F.sum("n_diagnoses").alias("pairs"))
    file_stats = per_file.agg(
        total("pairs").alias("joined_rows"),
        F.count("filename").alias("catalog_files"),
        F.count("pairs").alias("matched_files"),
    )
    patient_rows = catalog.select("patient_id", F.lit(True).alias("is_scan")).union(
        diagnoses.select("patient_id", F.lit(False))
    )
    per_patient = patient_rows.groupBy("patient_id").agg(
        F.count_if("is_scan").alias("scans"),
        F.count_if(~F.col("is_scan")).alias("records"),
    )
    has_id = F.col("patient_id") != ""
    has_scans = F.col("scans") > 0
    has_diagnoses = F.col("records") > 0
    patient_stats = per_patient.agg(
        total("scans").alias("catalog_rows"),
        total("records").alias("diagnosis_rows"),
        F.count_if(has_id & has_scans & has_diagnoses).alias("matched_patients"),
        F.count_if(has_id & ~has_diagnoses).alias("unlabelled_patients"),
        F.count_if(has_id & ~has_scans).alias("unscanned_patients"),
    )
    return join_reports([file_stats, patient_stats]).select(
        *patient_stats.columns[:2], *file_stats.columns, *patient_stats.columns[2:]
    )


def dataset_funnel(
    catalog: DataFrame, diagnoses: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Count the rows at each of the ``FUNNEL_STAGES``, from the catalog to the OCT dataset."""
    oct_scans = catalog.where(scans.is_oct_image()).select("patient_id", "filename")
    joined = join_skewed(
        oct_scans,
        first_diagnoses(diagnoses.drop("subdiscipline")),
        "patient_id",
        "left",
    )
    per_file = joined.groupBy("filename").agg(
        F.count("*").alias("rows"),
        F.sum("n_diagnoses").alias("pairs"),
        F.min_by("label", "label_seq").alias("label"),
    )
    per_label = per_file.groupBy("label").agg(
        F.sum("rows").alias("rows"),
        F.sum("pairs").alias("pairs"),
        F.count("*").alias("files"),
    )
    label, n_files = F.col("label"), F.col("files")
    later_stages = per_label.agg(
        total("rows").alias("oct_rows"),
        total(n_files).alias("oct_files"),
        total("pairs").alias("joined_rows"),
        total(F.when(label.isNotNull(), n_files)).alias("labelled_files"),
        total(F.when((label != "") & (n_files >= min_samples), n_files)).alias(
            "supported_files"
        ),
    )
    first_stage = catalog.agg(F.count("*").alias("catalog_rows"))
    stages = first_stage.unpivot([], None, "stage", "n").union(
        later_stages.unpivot([], None, "stage", "n")
    )
    position = F.array_position(F.lit(list(FUNNEL_STAGES)), F.col("stage")).cast("int")
    return stages.select("stage", position.alias("position"), "n")


def patient_overview(catalog: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return one row per scanned patient, with distinct file counts by type and eye and the first diagnosis."""
    conditions = {
        "n_oct": scans.is_oct_image(),
        "n_photos": scans.is_photograph(),
        "n_left": scans.eye() == "left",
        "n_right": scans.eye() == "right",
    }
    grouped = filter_valid_patient_ids(catalog).groupBy("patient_id", "filename")
    flags = grouped.agg(
        *(F.bool_or(condition).alias(name) for name, condition in conditions.items())
    )
    counts = flags.groupBy("patient_id").agg(
        F.count("*").alias("n_files"),
        *(F.count_if(name).alias(name) for name in conditions),
    )
    overview = counts.join(
        first_diagnoses(diagnoses.drop("subdiscipline")), "patient_id", "left"
    )
    return overview.select(
        *counts.columns,
        zero_if_null("n_diagnoses"),
        F.col("label").alias("first_label"),
    )


def overridden_diagnoses(catalog: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Count the patients and OCT files affected by the first-diagnosis rule, per pair of kept and dropped labels."""
    labels = (
        filter_valid_patient_ids(diagnoses)
        .groupBy("patient_id", "label")
        .agg(F.min("label_seq").alias("label_seq"))
    )
    # Each patient's window partition now has at most one row per label.
    first_label = F.first("label").over(
        Window.partitionBy("patient_id").orderBy("label_seq")
    )
    pairs = labels.select(
        "patient_id",
        first_label.alias("kept_label"),
        F.col("label").alias("dropped_label"),
    )
    scans_per_patient = (
        filter_valid_patient_ids(catalog)
        .where(scans.is_oct_image())
        .groupBy("patient_id")
    )
    file_counts = scans_per_patient.agg(F.count_distinct("filename").alias("files"))
    overridden = pairs.where(F.col("kept_label") != F.col("dropped_label")).join(
        file_counts, "patient_id", "left"
    )
    return overridden.groupBy("kept_label", "dropped_label").agg(
        F.count("*").alias("n_patients"), total("files").alias("n_files")
    )


def _diagnosis_counts(diagnoses: DataFrame) -> DataFrame:
    return (
        filter_valid_patient_ids(diagnoses)
        .groupBy("patient_id")
        .agg(F.count("*").alias("n_diagnoses"))
    )
