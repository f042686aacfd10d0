"""Queries over the audit logs of previous extraction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.functions import scans
from scanprep.operators import audit, profiling
from scanprep.operators.catalog import parse_patient_name
from scanprep.plans.extraction import plan_backlog
from scanprep.queries import study
from scanprep.session import materialize, scratch_folder
from scanprep.sinks.tables import write_audit
from scanprep.sources.tables import load_table


def parse_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient ID, doctor ID and record name for each audit entry."""
    audit_df = (
        load_table(spark, data_dir, "audit_rows")
        .select("audit_id", "patient_name", "laterality")
        .distinct()
    )
    return parse_patient_name(audit_df).select(
        "audit_id", "patient_id", "doctor_id", "record_name"
    )


def audit_eligibility(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recompute each entry's extraction eligibility and rejection reason, and write the corrected audit to ``out``."""
    audit_df = (
        load_table(spark, data_dir, "audit_rows")
        .dropna(subset=["filename"])
        .drop("status")
        .distinct()
    )
    eligibility_df = audit.add_image_eligibility(audit_df).withColumn(
        "reason_opt_only", scans.logged_eligibility([scans.TOMOGRAPHY])
    )
    corrected_df = materialize(eligibility_df)
    write_audit(corrected_df, out or scratch_folder(spark, "audit"), F.col("eligible"))
    return corrected_df.select("audit_id", "filename", "reason", "reason_opt_only")


def audit_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit rows by modality, SOP class and pixel data presence."""
    audit_df = load_table(spark, data_dir, "audit_rows")
    return profiling.group_counts(
        audit_df, ["modality", "sop_class_uid", "has_pixel_array"]
    )


def duplicate_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit rows whose filename appears more than once."""
    columns = ["audit_id", "run_name", "filename", "modality", "patient_name"]
    return profiling.find_duplicate_rows(
        load_table(spark, data_dir, "audit_rows").select(columns), "filename"
    )


def extraction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogued scans with no successful extraction and write them to a manifest."""
    catalog_path, audit_path = (
        study.location(data_dir, table) for table in ("scan_catalog", "audit_rows")
    )
    return plan_backlog(
        spark, catalog_path, audit_path, scratch_folder(spark, "backlog")
    )
