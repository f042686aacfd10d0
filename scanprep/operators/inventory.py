"""Refresh the catalog incrementally by comparing file listings, so a rerun opens only new or changed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep import schemas
from scanprep.operators.catalog import catalog_files, filter_suffix
from scanprep.session import materialize
from scanprep.sources.files import CANNOT_BE_OPENED, is_packed

ADDED = "added"
CHANGED = "changed"
RETRIED = "retried"
UNCHANGED = "unchanged"
REMOVED = "removed"
# Listing metadata used to detect content changes. An inventory is the catalog plus these columns.
CHANGE_DETECTION_COLUMNS = ("size_bytes", "modified_at")
INVENTORY_SCHEMA = f"path string, {schemas.CATALOG_FIELDS}, route string, error string"
INVENTORY_SCHEMA += ", size_bytes bigint, modified_at timestamp"


def compare_listings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``path`` in either listing, with its ``old`` and ``new`` rows as structs and its ``change`` type.

    A file is unchanged only if its size and modification time are non-null and equal in both listings. Paths are
    unique in each listing, so the join is not skewed.
    """
    old, new = F.col("old"), F.col("new")
    pairs = before.select("path", F.struct("*").alias("old"))
    pairs = pairs.join(after.select("path", F.struct("*").alias("new")), "path", "full")
    is_same = (old.size_bytes == new.size_bytes) & (old.modified_at == new.modified_at)
    change = (
        F.when(old.isNull(), ADDED)
        .when(new.isNull(), REMOVED)
        .when(is_same, UNCHANGED)
        .otherwise(CHANGED)
    )
    return pairs.withColumn("change", change)


def refresh_catalog(inventory: DataFrame, files: DataFrame) -> DataFrame:
    """Return an ``INVENTORY_SCHEMA`` row and ``change`` for each DICOM file in ``files`` or the previous inventory.

    Unchanged and removed files keep their rows and are not opened. This includes corrupt files, but a file that
    failed to open is ``retried``, since permission changes do not show in a listing. A packed table has no listing
    separate from its contents, so all its headers are read in one scan, and only the headers are shuffled.
    """
    files = filter_suffix(files)
    if "modified_at" not in files.columns:
        files = files.withColumn("modified_at", F.lit(None).cast("timestamp"))
    listing = (
        catalog_files(files, CHANGE_DETECTION_COLUMNS)
        if is_packed(files)
        else files.select("path", "filename", "location", *CHANGE_DETECTION_COLUMNS)
    )
    change = F.col("change")
    needs_retry = (change == UNCHANGED) & F.col("old.error").startswith(
        CANNOT_BE_OPENED
    )
    diff = compare_listings(inventory, listing).withColumn(
        "change", F.when(needs_retry, RETRIED).otherwise(change)
    )
    diff = materialize(diff)
    can_reuse_row = change.isin(UNCHANGED, REMOVED)
    pending = diff.where(~can_reuse_row).select("new.*", change)
    refreshed = (
        pending
        if is_packed(files)
        else catalog_files(pending, [*CHANGE_DETECTION_COLUMNS, "change"])
    )
    return diff.where(can_reuse_row).select("old.*", change).unionByName(refreshed)
