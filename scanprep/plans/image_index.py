"""An index of extracted images, and jobs that reconcile the image folder with the archive and repair it.

A resumed extraction checks the index first and queries storage only for names missing from it. The index is
bucketed by name, so lookups never shuffle it, regardless of its size.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanprep import storage, versions
from scanprep.formats.pictures import choose_format
from scanprep.functions.names import base_name, escape_segment
from scanprep.operators.extraction import SAVED, extract_images
from scanprep.operators.profiling import group_counts
from scanprep.operators.reconciliation import (
    IMAGE_STATE_SCHEMA,
    MISSING,
    STATES_TO_EXTRACT,
    image_states,
)
from scanprep.plans.audit_trail import AuditTrail
from scanprep.schemas import column_names
from scanprep.session import qualify_path, shuffle_partitions, small_batches
from scanprep.sinks.bucketed import append_bucketed, read_bucketed
from scanprep.sinks.tables import write_tables
from scanprep.sources.files import open_files
from scanprep.sources.tables import create_empty_table


class ImageIndex:
    """Image states from the last reconciliation and subsequent audits, stored in ``out/image_index``.

    Rows follow ``IMAGE_STATE_SCHEMA``. Each version starts either empty or with the results of a reconciliation.
    Images saved by later runs are appended lazily with state ``saved`` on the next read, so a run that is never
    resumed has no indexing overhead. Each row is valid independently, so an interrupted append at worst leaves
    duplicate names. The indexed folder is ``images``, which defaults to ``out/images``.
    """

    def __init__(self, spark: SparkSession, out: str, images: str | None = None):
        self.spark = spark
        self.folder = qualify_path(spark, f"{out}/image_index")
        self._trail = AuditTrail(spark, out)
        self.images = qualify_path(spark, images or f"{out}/images")

    def replace(self, states_df: DataFrame) -> None:
        """Replace the index with a new version built from the folder's current image states."""
        self._trail.settle()
        self._append(
            versions.next_version(self.folder),
            states_df,
            shuffle_partitions(self.spark),
        )

    def read(self) -> DataFrame:
        """Update the index from any new audits and return all rows."""
        self._trail.settle()
        version = versions.latest_version(self.folder)
        default_metadata = {"buckets": shuffle_partitions(self.spark), "last_run": 0}
        metadata = (
            default_metadata
            if version is None
            else json.loads(versions.read_commit_note(version))
        )
        if self._trail.last_run() > metadata["last_run"]:
            version = version or versions.next_version(self.folder)
            self._append(
                version,
                _saved_images(self._trail.read(after=metadata["last_run"])),
                metadata["buckets"],
            )
        if version is None:
            return create_empty_table(
                self.spark, StructType.fromDDL(IMAGE_STATE_SCHEMA)
            )
        return read_bucketed(
            self.spark, version, IMAGE_STATE_SCHEMA, "image_name", metadata["buckets"]
        )

    def files(self) -> DataFrame:
        """Return the existing images in the schema expected by ``skip_existing`` and ``resolve_images``."""
        images_df = self.read().where(F.col("state") != MISSING)
        return images_df.select(
            F.col("image_name").alias("filename"),
            F.col("image_name").alias("path"),
            "size_bytes",
        )

    def for_resuming(self, trust_index: bool = True) -> DataFrame | None:
        """Return the ``files`` that a resumed run can skip, or None if there is no usable index.

        If the index is not trusted, or its image folder is missing or has a different path, the index is cleared
        so that later runs do not rely on stale entries.
        """
        self._trail.settle()
        version = versions.latest_version(self.folder)
        if not (version or self._trail.last_run()):
            return None
        is_same_folder = (
            version is None
            or json.loads(versions.read_commit_note(version))["images"] == self.images
        )
        if trust_index and is_same_folder and storage.is_folder(self.images):
            return self.files()
        self.replace(
            create_empty_table(self.spark, StructType.fromDDL(IMAGE_STATE_SCHEMA))
        )
        return None

    def _append(self, version: str, df: DataFrame, n_buckets: int) -> None:
        storage.make_folder(version)
        append_bucketed(
            df.select(column_names(IMAGE_STATE_SCHEMA)),
            version,
            "image_name",
            n_buckets,
        )
        metadata = {
            "images": self.images,
            "buckets": n_buckets,
            "last_run": self._trail.last_run(),
        }
        versions.commit(version, json.dumps(metadata))


def reconcile_images(
    spark: SparkSession,
    archive: str,
    images: str,
    out: str,
    image_format: str | None = None,
) -> DataFrame:
    """Reconcile a flat folder of extracted images with the archive to find problems a resumed run would miss.

    The image folder is not modified. The results replace ``out/image_index``, so pass the ``out`` of the
    extraction whose later runs should use them. Also writes the CSV tables ``image_counts`` (counts per state) and
    ``to_extract``, a manifest of the scans whose image is missing, damaged or stale. Returns one row per image;
    see ``image_states``.
    """
    index = ImageIndex(spark, out, images)
    images_df = open_files(spark, images, recursive=False)
    with small_batches(spark):
        index.replace(
            image_states(
                open_files(spark, archive), images_df, choose_format(image_format)
            )
        )
    states_df = index.read()
    pending_df = states_df.where(F.col("state").isin(*STATES_TO_EXTRACT)).dropna(
        subset=["path"]
    )
    manifest_df = pending_df.select(
        base_name("path").alias("filename"), "path", "state"
    )
    write_tables(
        out, image_counts=group_counts(states_df, ["state"]), to_extract=manifest_df
    )
    return states_df


def repair_images(
    spark: SparkSession,
    archive: str,
    images: str,
    out: str,
    image_format: str | None = None,
) -> DataFrame:
    """Re-extract the images that ``reconcile_images`` flagged as missing, damaged or stale, overwriting bad files.

    Only the affected scans are opened, and no other images are modified. The index in ``out`` then lists the
    repaired images as saved. Returns the audit.
    """
    index = ImageIndex(spark, out, images)
    trail = AuditTrail(spark, out)
    states_df = index.read()
    pending_df = (
        states_df.where(F.col("state").isin(*STATES_TO_EXTRACT)).select("path").dropna()
    )
    files_df = open_files(spark, archive)
    audit_df = extract_images(
        files_df,
        images,
        image_format,
        allowlist=pending_df,
        resume=False,
        record=trail.begin,
    )
    repaired_df = _saved_images(trail.finish(audit_df))
    index.replace(
        states_df.join(repaired_df, "image_name", "left_anti").unionByName(repaired_df)
    )
    return audit_df


def _saved_images(audit_df: DataFrame) -> DataFrame:
    subfolder = [escape_segment("manifest")] if "manifest" in audit_df.columns else []
    return audit_df.where(F.col("status") == SAVED).select(
        F.concat_ws("/", *subfolder, base_name("output_path")).alias("image_name"),
        "path",
        F.lit(None).cast("bigint").alias("size_bytes"),
        "rgb_md5",
        F.col("status").alias("state"),
    )
