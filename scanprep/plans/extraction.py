"""Jobs that extract images from scans and process the resulting audit trail.

Images are written to ``out/images`` and audits to ``out/audit``; see ``AuditTrail``. Repeat the same call to resume
an interrupted job. Images listed in the ``ImageIndex`` are skipped, so after deleting images manually, disable
``trust_index`` for one run or run ``reconcile_images``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep import schemas, storage
from scanprep.formats.pictures import choose_format
from scanprep.functions.names import escape_segment, image_name, is_dicom_name
from scanprep.functions.scans import TOMOGRAPHY
from scanprep.operators import audit as audit_log
from scanprep.operators import extraction as steps
from scanprep.operators.catalog import filter_suffix
from scanprep.operators.extraction import (
    ALREADY_EXISTS,
    IMAGE_METADATA_COLUMNS,
    SAVED,
    extract_images,
)
from scanprep.operators.joins import join_skewed
from scanprep.plans.audit_trail import AuditTrail
from scanprep.plans.image_index import ImageIndex
from scanprep.session import materialize, qualify_path
from scanprep.sinks.keyed import KeyedTable
from scanprep.sinks.tables import write_table
from scanprep.sources.files import (
    with_file_digests,
    file_exists,
    with_file_location,
    open_files,
    scan_manifest,
)
from scanprep.sources.tables import (
    find_tables,
    read_named_tables,
    read_latest_version,
    read_table,
)


def extract_bucket(
    spark: SparkSession,
    bucket: str,
    out: str,
    allowlist: str | None = None,
    image_format: str | None = None,
    trust_index: bool = True,
) -> DataFrame:
    """Extract an image from every eligible scan in a bucket, skipping scans that already have one.

    ``allowlist`` is a CSV table whose ``filename`` column restricts the run. Returns the audit.
    """
    allowlist_df = (
        None if allowlist is None else read_table(spark, allowlist, "filename string")
    )
    files_df = open_files(spark, bucket)
    folder = f"{out}/images"
    trail = AuditTrail(spark, out)
    index_df = ImageIndex(spark, out).for_resuming(trust_index)
    audit_df = extract_images(
        files_df,
        folder,
        image_format,
        allowlist=allowlist_df,
        record=trail.begin,
        known_images=index_df,
    )
    return trail.finish(audit_df)


def extract_manifest(
    spark: SparkSession,
    manifest: str,
    archive: str,
    out: str,
    indexed: bool = False,
    flat: bool = False,
    image_format: str | None = None,
    trust_index: bool = True,
) -> DataFrame:
    """Extract images from the files listed in a CSV manifest.

    Only the listed files are opened, each once. Duplicate filenames resolve to the path that sorts first. If the
    archive is ``flat``, directory listing is skipped. Set ``indexed`` if the manifest starts with an index
    column, which is then used as ``line_id``. Returns an audit with one row per manifest line.
    """
    manifest_df = read_manifest(spark, manifest, indexed)
    return _extract_lines(
        manifest_df, F.lit(""), archive, out, flat, image_format, trust_index
    )


def extract_manifests(
    spark: SparkSession,
    manifests: str,
    archive: str,
    out: str,
    flat: bool = False,
    image_format: str | None = None,
    trust_index: bool = True,
) -> DataFrame:
    """Extract images for multiple indexed manifests in one job, with one output folder per manifest.

    ``manifests`` is a folder of ``<name>.csv`` files or ``manifest=<name>`` partitions. The archive is listed
    once. Images are written to ``out/images/<name>``, and the audit's CSV tables are partitioned by manifest.
    Returns an audit with one row per manifest line, like ``extract_manifest``.
    """
    paths = list(find_tables(spark, manifests, "manifest").values())
    manifest_df = read_named_tables(
        spark, paths, "manifest", schemas.MANIFEST, index_col="line_id", keep_empty=True
    )
    subfolder = F.concat(escape_segment("manifest"), F.lit("/"))
    return _extract_lines(
        manifest_df, subfolder, archive, out, flat, image_format, trust_index
    )


def export_oct_slices(
    spark: SparkSession, bucket: str, out: str, image_format: str | None = None
) -> DataFrame:
    """Export the middle slice of every tomography volume, overwriting previous exports.

    Writes and returns ``metadata``, which contains only the saved scans, each with its image's ``output_path``.
    """
    files_df = open_files(spark, bucket)
    audit_df = extract_images(
        files_df, f"{out}/images", image_format, modalities=[TOMOGRAPHY], resume=False
    )
    metadata_df = materialize(audit_df.where(F.col("status") == SAVED).drop("error"))
    write_table(metadata_df, f"{out}/metadata")
    return metadata_df


def read_manifest(
    spark: SparkSession, manifest: str, indexed: bool = False
) -> DataFrame:
    """Read a manifest as ``line_id`` and ``filename``, generating unique IDs if it has no index column."""
    if indexed:
        return read_table(
            spark, manifest, schemas.MANIFEST, index_col="line_id", keep_empty=True
        )
    filenames_df = read_table(spark, manifest, "filename string", keep_empty=True)
    return materialize(
        filenames_df.select(
            F.monotonically_increasing_id().alias("line_id"), "filename"
        )
    )


def image_inventory(
    spark: SparkSession, out: str, image_format: str | None = None
) -> DataFrame:
    """List the audited scans that currently have an image in ``out``, along with each image's origin.

    If any run saved the image, including an interrupted run, ``origin`` is ``new`` and ``md5`` is the digest
    of its RGB bytes. Otherwise the image already existed: ``origin`` is ``kept`` and ``md5`` is the file digest.
    """
    latest_md5 = F.max_by(
        "rgb_md5", F.when(F.col("status") == SAVED, F.col("run"))
    ).alias("rgb_md5")
    scans_df = (
        filter_suffix(AuditTrail(spark, out).read()).groupBy("filename").agg(latest_md5)
    )
    names_df = scans_df.withColumn(
        "image_name", image_name("filename", choose_format(image_format))
    )
    images_df = with_file_digests(
        with_file_location(names_df, f"{out}/images", "image_name"), "md5"
    ).dropna(subset=["digest"])
    origin = F.when(F.isnull("rgb_md5"), "kept").otherwise("new").alias("origin")
    return images_df.select(
        "filename", origin, F.coalesce("rgb_md5", "digest").alias("md5")
    )


def merge_audit_log(spark: SparkSession, log: str, table: str) -> DataFrame:
    """Upsert a Parquet batch of audit records into a table and return the latest state of each file.

    The upsert writes the batch's records without reading any others. States are derived at read time, so
    batches may arrive out of order, overlap, or be replayed after an interruption.
    """
    audit_table = KeyedTable(
        spark, table, audit_log.VISIT_SCHEMA, ["filename", "audit_id"]
    )
    audit_table.upsert(
        read_latest_version(spark, log, audit_log.VISIT_SCHEMA).dropna(
            subset=["filename"]
        )
    )
    return audit_log.latest_file_states(audit_table.read())


def plan_backlog(
    spark: SparkSession, catalog: str, log: str, manifest: str
) -> DataFrame:
    """Write the catalogued scans that still lack an image as an indexed manifest for the next run.

    Returns the backlog.
    """
    scans_df = read_latest_version(spark, catalog, schemas.STUDY_TABLES["scan_catalog"])
    backlog_df = materialize(
        audit_log.extraction_backlog(
            scans_df, read_latest_version(spark, log, audit_log.VISIT_SCHEMA)
        )
    )
    write_table(backlog_df, manifest, index_col="row_id")
    return backlog_df.drop("row_id")


def _extract_lines(
    df: DataFrame,
    subfolder: Column,
    archive: str,
    out: str,
    flat: bool,
    image_format: str | None,
    trust_index: bool,
) -> DataFrame:
    """Extract each distinct ``entry`` (subfolder and filename) once, and audit every manifest line referencing it."""
    spark = df.sparkSession
    image_format = choose_format(image_format)
    folder = qualify_path(spark, f"{out}/images")
    trail = AuditTrail(spark, out)
    entry_folder = F.col("entry.subfolder")
    df = materialize(
        df.withColumn("entry", F.struct(subfolder.alias("subfolder"), "filename"))
    )
    files_df = scan_manifest(df, archive) if flat else open_files(spark, archive)
    entries_df = df.groupBy("entry", "filename").agg(
        F.min("line_id").alias("first_line")
    )
    matched_df = join_skewed(
        files_df.select("filename", "path"),
        df.select("filename").distinct(),
        "filename",
        "left_semi",
    )
    entries_df = entries_df.join(
        matched_df.groupBy("filename").agg(F.min("path").alias("path")), "filename"
    )
    entries_df = materialize(
        _mark_done(
            entries_df,
            folder,
            image_format,
            ImageIndex(spark, out).for_resuming(trust_index),
        )
    )

    pending_df = entries_df.where(~F.col("is_done")).select("path", "entry")
    evaluated_df = steps.evaluate_files(
        files_df, folder, image_format, allowlist=pending_df, subfolder=entry_folder
    )
    results_df = entries_df.drop("filename").join(
        evaluated_df.drop("filename", "path", "grey"), "entry", "left"
    )
    audit_df = trail.begin(_build_line_audit(df, materialize(results_df)))
    steps.save_eligible_images(evaluated_df, folder, image_format)
    return trail.finish(audit_df)


def _mark_done(
    entries_df: DataFrame, folder: str, image_format: str, index_df: DataFrame | None
) -> DataFrame:
    """Add an ``is_done`` flag for entries whose image exists, checking the index first and falling back to storage."""
    subfolder = F.col("entry.subfolder")
    is_unindexed = F.col("pending")
    output_path = steps.image_location(folder, image_format, subfolder)
    if index_df is None:
        return entries_df.withColumn(
            "is_done", F.lit(storage.is_folder(folder) and file_exists(output_path))
        )
    names_df = entries_df.withColumn(
        "image_name", F.concat(subfolder, image_name("filename", image_format))
    )
    is_done = ~is_unindexed | file_exists(F.when(is_unindexed, output_path))
    return steps.mark_pending_by_name(names_df, index_df).select(
        *entries_df.columns, is_done.alias("is_done")
    )


def _build_line_audit(manifest_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join each manifest line to its entry's result. Only the first line of a saved entry is marked as saved."""
    df = join_skewed(manifest_df, results_df, "entry", "left")
    is_saved = F.col("status") == SAVED
    is_missing = is_dicom_name("filename") & F.isnull("path")
    has_image = F.col("is_done") | (is_saved & (F.col("line_id") > F.col("first_line")))
    status = F.when(is_missing, "error").when(has_image, ALREADY_EXISTS)
    updates = {
        "status": F.coalesce(status, F.col("status"), F.lit("not_dicom")),
        "error": F.when(is_missing, "not in the archive").otherwise(F.col("error")),
    }
    image_cols = (
        F.when(is_saved, F.col(name)).alias(name) for name in IMAGE_METADATA_COLUMNS
    )
    manifest_cols = manifest_df.drop("entry", "filename").columns
    return df.withColumns(updates).select(
        *manifest_cols, *schemas.column_names(steps.FILE_STATUS_SCHEMA), *image_cols
    )
