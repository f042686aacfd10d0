"""Reconcile the images stored in a folder with those expected from an archive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.formats import pictures
from scanprep.functions.names import image_name
from scanprep.functions.scans import IMAGE_MODALITIES
from scanprep.operators.catalog import filter_suffix
from scanprep.operators.extraction import rejection
from scanprep.operators.ordering import first_per_key
from scanprep.pixels import md5_hex
from scanprep.sources.dicom import read_dicom_images
from scanprep.sources.images import validate_images, map_images

IMAGE_STATE_SCHEMA = (
    "image_name string, path string, size_bytes bigint, rgb_md5 string, state string"
)
MISSING = "missing"
STATES_TO_EXTRACT = (MISSING, "damaged", "stale")


def image_states(scans: DataFrame, images: DataFrame, image_format: str) -> DataFrame:
    """Return one ``IMAGE_STATE_SCHEMA`` row per image listed in ``images`` or expected from extracting ``scans``.

    ``path`` refers to the source scan; size and checksum describe the stored file. ``state`` is the first match of:

    ``missing``    the image is not in the folder
    ``damaged``    the file is corrupt or truncated
    ``no_source``  the image has no source scan
    ``stale``      its dimensions or pixels differ from what the scan currently produces
    ``current``    it matches the expected image, regardless of encoding

    Images are hashed in the tasks that decode them, so only names and checksums are shuffled.
    """
    fingerprint = F.struct("height", "width", "rgb_md5")
    stored = validate_images(images).select(
        F.col("filename").alias("image_name"),
        F.col("size_bytes").cast("bigint"),
        "rgb_md5",
        fingerprint.alias("stored"),
    )
    name_col = image_name("filename", image_format).alias("image_name")
    expected = _expected_images(scans, image_format).select(
        name_col, "path", fingerprint.alias("wanted")
    )
    state = (
        F.when(F.isnull("stored"), MISSING)
        .when(F.isnull("rgb_md5"), "damaged")
        .when(F.isnull("path"), "no_source")
        .when(F.col("stored") != F.col("wanted"), "stale")
        .otherwise("current")
    )
    joined = first_per_key(expected, ["image_name"], ["path"]).join(
        stored, "image_name", "full"
    )
    return joined.select(
        "image_name", "path", "size_bytes", "rgb_md5", state.alias("state")
    )


def _expected_images(scans: DataFrame, image_format: str) -> DataFrame:
    """Return the eligible scans with their ``rgb_md5`` after an encode/decode round trip, since JPEG is lossy."""

    def hash_round_trip(rgb: np.ndarray) -> Iterator[tuple]:
        yield (md5_hex(pictures.decode(pictures.encode(rgb, image_format)).tobytes()),)

    decoded = read_dicom_images(filter_suffix(scans), IMAGE_MODALITIES)
    eligible = decoded.where(
        F.isnotnull("rgb_md5") & rejection(IMAGE_MODALITIES).isNull()
    )
    return (
        eligible
        if image_format == "png"
        else map_images(eligible, hash_round_trip, "rgb_md5 string")
    )
