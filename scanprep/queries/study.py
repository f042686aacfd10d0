"""Loaders that convert the tables in a study's data folder to the schemas the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanprep.models import class_names
from scanprep.operators.labels import select_valid_diagnoses, parse_labels
from scanprep.sources.files import from_packed_table
from scanprep.sources.images import label_by_folder
from scanprep.sources.tables import load_table

NUM_CLASSES = 20
IMAGE_FORMAT = "png"
# Only these extensions are recognised in the study's image folders, regardless of the installed codecs.
IMAGE_FORMATS = (IMAGE_FORMAT,)


def location(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the objects in the scan bucket as a DataFrame of files."""
    return from_packed_table(
        load_table(spark, data_dir, "archive_objects"), "object_key"
    )


def extracted_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat image folder written by previous runs as a DataFrame of files."""
    return from_packed_table(load_table(spark, data_dir, "slice_images"), "image_name")


def image_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the image tree, labelling each image by its folder."""
    return label_by_folder(
        from_packed_table(load_table(spark, data_dir, "tree_images")), IMAGE_FORMATS
    )


def classes(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the study's disease class names, ordered by class index."""
    return class_names(
        load_table(spark, data_dir, "model_head"), "class_name", NUM_CLASSES
    )


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing scan catalog, which may contain multiple rows per file."""
    return load_table(spark, data_dir, "scan_catalog").drop("listed_at")


def diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the master diagnosis sheet."""
    return select_valid_diagnoses(
        parse_labels(load_table(spark, data_dir, "label_lines"))
    )
