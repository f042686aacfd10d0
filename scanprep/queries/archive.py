"""Queries over the raw scan files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.operators import catalog, extraction, volumes
from scanprep.plans import classification
from scanprep.plans.catalog import (
    export_headers,
    export_typed_headers,
    get_catalog_table,
    tabulate_headers,
)
from scanprep.plans.extraction import export_oct_slices, extract_bucket
from scanprep.queries import study
from scanprep.session import scratch_folder
from scanprep.sources import dicom
from scanprep.sources.tables import load_table

OVERVIEW_KEYWORDS = (
    "TransferSyntaxUID",
    "ImageType",
    "StudyDate",
    "Modality",
    "PatientName",
    "PatientID",
    "Laterality",
    "ImageComments",
    "PhotometricInterpretation",
    "NumberOfFrames",
    "Rows",
    "Columns",
)


def read_dicom_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``OVERVIEW_KEYWORDS`` tags present in each readable DICOM file, one row per file and keyword."""
    tags = dicom.read_dicom_tags(_load_dicom_files(spark, data_dir), OVERVIEW_KEYWORDS)
    return tags.select("path", F.explode("tags").alias("keyword", "value"))


def export_dicom_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full header of each readable DICOM file, one row per file and element."""
    return export_headers(
        spark,
        study.location(data_dir, "archive_objects"),
        scratch_folder(spark, "headers"),
    )


def typed_dicom_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export header elements, including nested ones, as strings and numbers, one row per file and element path."""
    return export_typed_headers(
        spark,
        study.location(data_dir, "archive_objects"),
        scratch_folder(spark, "headers"),
    )


def header_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ``OVERVIEW_KEYWORDS`` of each readable DICOM file as typed columns and list its malformed tags."""
    archive_path = study.location(data_dir, "archive_objects")
    output_dir = scratch_folder(spark, "headers")
    headers = tabulate_headers(spark, archive_path, output_dir, OVERVIEW_KEYWORDS)
    return (
        headers.where(F.isnull("error"))
        .drop("error")
        .withColumn("garbled", F.map_keys("garbled"))
    )


def dicom_tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DICOM tag frequencies by modality."""
    return catalog.tag_frequencies(study.archive(spark, data_dir))


def probe_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pixel data presence, array rank and colour model for each readable file ahead of extraction."""
    headers = dicom.read_dicom_catalog(_load_dicom_files(spark, data_dir)).where(
        F.isnull("error")
    )
    columns = [
        "path",
        "modality",
        "sop_class_uid",
        "photometric",
        "has_pixel_array",
        "ndim",
    ]
    return catalog.project_fields(headers, columns, defaults={"photometric": ""})


def volume_pixel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and min/max stored pixel values of each decodable volume."""
    stats = dicom.read_pixel_stats(_load_dicom_files(spark, data_dir))
    return stats.select(
        "path", "frames", "height", "width", "samples", "min_value", "max_value"
    )


def middle_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the middle frame of each greyscale scan as raw and normalised arrays."""
    slices = dicom.read_middle_slices(_load_dicom_files(spark, data_dir))
    return slices.select(
        "path", "frame_index", "height", "width", "raw_values", "normalised"
    )


def volume_rgb_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min/max pixel values and RGB middle frame of each decodable scan.

    Includes colour scans. Normalisation is applied as a DataFrame transformation.
    """
    middle_frames = dicom.read_pixel_stats(
        _load_dicom_files(spark, data_dir), with_middle_frame=True
    )
    rgb_frames = volumes.gray_to_rgb(volumes.normalize_pixels(middle_frames))
    columns = [
        "path",
        "min_value",
        "max_value",
        "frame_index",
        "height",
        "width",
        "values",
    ]
    return catalog.project_fields(rgb_frames, columns, rename={"values": "rgb_values"})


def archive_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans with different object keys but the same basename, whose output image names would collide."""
    return catalog.find_name_collisions(study.archive(spark, data_dir))


def allowlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DICOM files listed in any manifest and flag those pending extraction, without reading file contents."""
    files = _load_dicom_files(spark, data_dir).select("path", "filename")
    allowed_files = catalog.filter_allowlist(
        files, load_table(spark, data_dir, "manifest_rows")
    )
    flagged_files = extraction.mark_pending(
        allowed_files, study.extracted_images(spark, data_dir), study.IMAGE_FORMAT
    )
    return flagged_files.select("path", "image_name", "pending")


def extract_bucket_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract an image from each eligible scan in the bucket and return one audit row per object."""
    audit_df = extract_bucket(
        spark,
        study.location(data_dir, "archive_objects"),
        scratch_folder(spark, "extraction"),
    )
    return audit_df.select("path", "status", "height", "width", "rgb_md5")


def extract_oct_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the middle slice of each OCT volume and return one metadata row per saved image."""
    metadata = export_oct_slices(
        spark,
        study.location(data_dir, "archive_objects"),
        scratch_folder(spark, "slices"),
    )
    return metadata.fillna("", ["laterality", "patient_name"]).select(
        "filename",
        "path",
        "sop_class_uid",
        "laterality",
        "patient_name",
        "frame_index",
        "height",
        "width",
        "rgb_md5",
    )


def classify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a diagnosis for each OCT scan in the bucket using the study's pretrained model."""
    archive_path, model_path = (
        study.location(data_dir, table)
        for table in ("archive_objects", "vision_checkpoint")
    )
    return classification.classify_archive(
        spark, archive_path, model_path, scratch_folder(spark, "predictions")
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest catalog row for each file, then upsert the current headers from the bucket."""
    table = get_catalog_table(spark, scratch_folder(spark, "catalog"))
    table.upsert(catalog.latest_catalog_rows(study.catalog(spark, data_dir)))
    return catalog.merge_catalog(table, study.archive(spark, data_dir))


def _load_dicom_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.filter_suffix(study.archive(spark, data_dir)).drop("modified_at")
