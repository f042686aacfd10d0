"""Queries over the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep import schemas
from scanprep.operators import catalog, profiling, sketches
from scanprep.queries import study
from scanprep.session import scratch_folder
from scanprep.sinks.tables import write_table
from scanprep.sources.tables import load_table, read_table

# Midpoint between the frequency at which an ID must be reported (0.2%) and the one below which it must be excluded.
FREQUENT_PATIENT_FRACTION = 0.0015


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing fields, assign a route to each row, and write the result partitioned by route."""
    routed_df = catalog.route_modality(study.catalog(spark, data_dir))
    output_dir = write_table(
        routed_df, scratch_folder(spark, "routes"), "parquet", partition_by=["route"]
    )
    return spark.read.schema(routed_df.schema).parquet(output_dir)


def catalog_csv_round_trip(
    spark: SparkSession, data_dir: str, indexed: bool = True
) -> DataFrame:
    """Write the catalog to CSV and read it back, keeping ``row_id`` as an unnamed index column only if ``indexed``."""
    catalog_df = study.catalog(spark, data_dir)
    output_dir = scratch_folder(spark, "catalog")
    if not indexed:
        return read_table(
            spark,
            write_table(catalog_df.drop("row_id"), output_dir),
            schemas.CATALOG_FIELDS,
        )
    write_table(catalog_df, output_dir, index_col="row_id")
    return read_table(
        spark,
        output_dir,
        f"row_id bigint, {schemas.CATALOG_FIELDS}",
        index_col="row_id",
    )


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for laterality, modality and SOP class."""
    return profiling.code_frequencies(
        study.catalog(spark, data_dir), ["laterality", "modality", "sop_class_uid"]
    )


def other_scan_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog rows of non-image OCT files by SOP class."""
    routed_df = catalog.route_modality(study.catalog(spark, data_dir))
    return profiling.group_counts(
        routed_df.where(F.col("route") == "opt_other"), ["modality", "sop_class_uid"]
    )


def eyes_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count left-eye and right-eye rows per route."""
    return catalog.laterality_counts(
        catalog.route_modality(study.catalog(spark, data_dir)), by=["route"]
    )


def take_catalog_rows(
    spark: SparkSession, data_dir: str, n: int = 1000, offset: int = 32
) -> DataFrame:
    """Return a page of the catalog's DICOM rows, ordered by filename and row ID."""
    df = catalog.filter_suffix(study.catalog(spark, data_dir)).select(
        "row_id", "filename", "patient_id", "modality"
    )
    return catalog.paginate_rows(df, n, ["filename", "row_id"], offset).select(
        "position", *df.columns
    )


def lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up catalog rows for each file listed in a manifest. Unmatched files get one row with ``found=False``."""
    catalog_df = study.catalog(spark, data_dir).drop("sop_class_uid")
    result_df = catalog.lookup_rows(
        catalog_df, "filename", load_table(spark, data_dir, "manifest_rows")
    )
    return result_df.select(
        "filename", "row_id", "found", "patient_id", "modality", "laterality"
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct file and patient counts per modality and overall."""
    profile = sketches.approx_key_profile(
        study.catalog(spark, data_dir), "modality", ["filename", "patient_id"]
    )
    return profile.toDF("modality", "n_rows", "approx_files", "approx_patients")


def approx_frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters among the catalog's patient IDs, such as device defaults."""
    frequent = sketches.frequent_values(
        study.catalog(spark, data_dir), F.col("patient_id"), FREQUENT_PATIENT_FRACTION
    )
    return frequent.withColumnRenamed("value", "patient_id")
