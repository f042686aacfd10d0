"""Streaming jobs that read from an inbox, a landing folder for incoming Parquet files.

With a trigger ``interval`` such as ``"1 minute"``, a job runs until it is stopped. Without one, it processes the
files added since its last run and returns its output table, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanprep.operators.labels import select_valid_diagnoses, parse_labels
from scanprep.schemas import STUDY_TABLES
from scanprep.sources.files import from_packed_table
from scanprep.sources.tables import read_input
from scanprep.streaming import archive, catalog, monitoring
from scanprep.streaming.runner import FILES_PER_BATCH, read_inbox


def stream_catalog(
    spark: SparkSession,
    inbox: str,
    out: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Catalog each incoming bucket object exactly once."""
    archive.start_catalog_stream(
        _read_object_stream(spark, inbox, files_per_batch), out, interval
    ).awaitTermination()
    return archive.read_catalog(spark, out)


def stream_images(
    spark: SparkSession,
    inbox: str,
    out: str,
    image_format: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Extract images from incoming bucket objects, deduplicated by filename."""
    archive.start_extraction_stream(
        _read_object_stream(spark, inbox, files_per_batch), out, image_format, interval
    ).awaitTermination()
    return archive.image_receipts_table(spark, out).read()


def stream_summary(
    spark: SparkSession,
    inbox: str,
    out: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update scan, eye and patient counts per modality and SOP class from incoming catalog rows."""
    catalog_df = read_inbox(spark, inbox, STUDY_TABLES["scan_catalog"], files_per_batch)
    catalog.start_summary_stream(catalog_df, out, interval).awaitTermination()
    return catalog.running_summary_table(spark, out).read().drop("last_batch")


def stream_labels(
    spark: SparkSession,
    inbox: str,
    out: str,
    label_lines: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Label OCT scans by joining incoming catalog rows to a static diagnosis sheet."""
    catalog_df = read_inbox(spark, inbox, STUDY_TABLES["scan_catalog"], files_per_batch)
    diagnoses = select_valid_diagnoses(
        parse_labels(read_input(spark, label_lines, order_col="label_seq"))
    )
    catalog.start_labelling_stream(
        catalog_df, diagnoses, out, interval
    ).awaitTermination()
    return catalog.labelled_scans_table(spark, out).read()


def stream_progress(
    spark: SparkSession,
    inbox: str,
    out: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track hourly extraction progress from incoming audit rows, handling duplicates and late data."""
    audit_df = read_inbox(spark, inbox, STUDY_TABLES["audit_rows"], files_per_batch)
    monitoring.start_audit_stream(audit_df, out, interval).awaitTermination()
    return monitoring.hourly_audit_table(spark, out).read().drop("last_batch")


def stream_confusion(
    spark: SparkSession,
    inbox: str,
    out: str,
    num_classes: int,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update confusion matrix counts and loss from incoming model outputs."""
    predictions_df = read_inbox(
        spark, inbox, STUDY_TABLES["model_outputs"], files_per_batch
    )
    monitoring.start_predictions_stream(
        predictions_df, num_classes, out, interval
    ).awaitTermination()
    return monitoring.confusion_counts_table(spark, out).read()


def _read_object_stream(
    spark: SparkSession, inbox: str, files_per_batch: int
) -> DataFrame:
    return from_packed_table(
        read_inbox(spark, inbox, STUDY_TABLES["archive_objects"], files_per_batch),
        "object_key",
    )
