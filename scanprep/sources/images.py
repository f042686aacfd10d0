"""Read image folders with a ``split/label/file`` layout.

An *images* DataFrame is either a files DataFrame of image files, or holds decoded images as ``height``,
``width`` and row-major ``rgb`` (or ``grey``) bytes. Operators accept both forms. Files are decoded and
processed in a single pass, so the pixel data never leaves the Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep import versions
from scanprep.formats import pictures
from scanprep.functions.names import has_suffix, unescape_segment
from scanprep.operators.joins import join_skewed
from scanprep.pixels import to_image_columns, as_rgb, md5_hex
from scanprep.schemas import column_names
from scanprep.session import qualify_path
from scanprep.sources.files import map_files, open_files
from scanprep.sources.tables import read_latest_version
from scanprep.tasks import flat_map_rows

IMAGE_SCHEMA = "height int, width int, rgb binary"


def read_image_folder(
    spark: SparkSession,
    root: str,
    formats: Sequence[str] | None = None,
    escaped: bool = False,
) -> DataFrame:
    """List an image folder with ``split_name`` and ``label``; see ``label_by_folder``.

    If ``escaped`` is set, names that were too long for a folder are restored from the sidecar table.
    """
    images = label_by_folder(open_files(spark, root), formats, escaped)
    if escaped and versions.latest_version(get_folder_names_path(spark, root)):
        full_names = read_latest_version(spark, get_folder_names_path(spark, root))
        for col_name in ("split_name", "label"):
            images = join_skewed(
                images,
                full_names.withColumnRenamed("folder", col_name),
                col_name,
                "left",
            )
            images = images.withColumn(
                col_name, F.coalesce("full_name", col_name)
            ).drop("full_name")
    return images


def get_folder_names_path(spark: SparkSession, root: str) -> str:
    """Return the path of the sidecar Parquet table that maps each shortened ``folder`` to its ``full_name``."""
    return f"{qualify_path(spark, root)}_folder_names"


def label_by_folder(
    files: DataFrame, formats: Sequence[str] | None = None, escaped: bool = False
) -> DataFrame:
    """Add ``split_name`` and ``label`` from the first two segments of each path.

    ``error`` is set for files outside a label folder and for extensions not in ``formats``, which
    defaults to all formats with an available decoder. Set ``escaped`` for a tree written by ``organize_images``.
    """
    segments = F.split("path", "/", 3)
    split_name, label = (F.get(segments, position) for position in (0, 1))
    if escaped:
        split_name = unescape_segment(split_name)
        label = unescape_segment(label)
    extension_checks = (
        has_suffix("path", f".{ext}")
        for ext in formats or pictures.get_available_formats()
    )
    error = F.when(F.size(segments) < 3, "not inside a split and label folder")
    error = error.when(~reduce(or_, extension_checks), "not named like an image")
    return files.withColumns({"split_name": split_name, "label": label, "error": error})


def decode_images(images: DataFrame) -> DataFrame:
    """Decode each image to ``height``, ``width`` and ``rgb``, recording failures in ``error``."""
    return map_images(images, lambda rgb: [to_image_columns(rgb)], IMAGE_SCHEMA)


def validate_images(images: DataFrame) -> DataFrame:
    """Decode each image to verify its integrity, keeping ``height``, ``width`` and ``rgb_md5`` but not the pixels."""
    schema = "height int, width int, rgb_md5 string"
    return map_images(
        images, lambda rgb: [(*rgb.shape[:2], md5_hex(rgb.tobytes()))], schema
    )


def filter_valid_images(images: DataFrame) -> DataFrame:
    """Return the rows without an ``error``."""
    return images.where(F.isnull("error")).drop("error")


def get_image_errors(images: DataFrame) -> DataFrame:
    """Return the ``path`` and ``error`` of each invalid image."""
    return images.where(F.isnotnull("error")).select("path", "error")


def map_images(
    images: DataFrame,
    map_fn: Callable[..., Iterable[tuple]],
    schema: str,
    arguments: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per tuple from ``map_fn(image, *arguments)``; each image is a height x width x 3 byte array.

    A row that already has an ``error``, or fails to decode, produces one row of nulls with that error.
    """
    existing_error = (
        F.col("error") if "error" in images.columns else F.lit(None).cast("string")
    )
    images = images.withColumn("_known_error", existing_error).drop("error")
    is_valid = F.isnull("_known_error")
    pixel_col = next((name for name in ("rgb", "grey") if name in images.columns), None)
    nulls = (None,) * len(column_names(schema))

    def process_file(stream: BinaryIO, *args) -> Iterable[tuple]:
        return map_fn(pictures.decode(stream.read()), *args)

    def process_pixels(
        data: bytes | None, height: int, width: int, *args
    ) -> Iterator[tuple]:
        yield from (
            [nulls] if data is None else map_fn(as_rgb(data, height, width), *args)
        )

    if pixel_col:
        input_cols = [F.when(is_valid, F.col(pixel_col)), "height", "width", *arguments]
        mapped = flat_map_rows(
            images, process_pixels, input_cols, schema, drop=[pixel_col]
        )
        return mapped.withColumnRenamed("_known_error", "error")
    mapped = map_files(images, process_file, schema, arguments, only=is_valid)
    return mapped.withColumn("error", F.coalesce("_known_error", "error")).drop(
        "_known_error"
    )
