"""Build a ``split/label/image`` directory tree from split files and a flat folder of images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.formats.pictures import get_available_formats
from scanprep.functions.names import escape_segment, image_name, is_truncated
from scanprep.operators.joins import join_skewed
from scanprep.session import materialize
from scanprep.sinks.images import copy_files
from scanprep.sinks.tables import publish
from scanprep.sources.files import is_table, with_file_location, open_files
from scanprep.sources.images import get_folder_names_path


def resolve_images(
    splits: DataFrame, images: DataFrame, image_format: str | None = None
) -> DataFrame:
    """Left join each distinct ``split_name``, ``label`` and ``image_name`` to its file and add a ``found`` flag."""
    files = images.withColumnRenamed("filename", "image_name")
    joined = _wanted_images(splits, image_format).join(files, "image_name", "left")
    return joined.withColumn("found", F.isnotnull("path"))


def image_coverage(
    splits: DataFrame, images: DataFrame, image_format: str | None = None
) -> DataFrame:
    """Count the found, empty and missing images per split and class."""
    resolved = resolve_images(splits.dropna(subset=["label"]), images, image_format)
    counts = resolved.groupBy("split_name", "label").agg(
        F.count("*").alias("n_files"),
        F.count_if("found").alias("n_found"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
        F.count_if(~F.col("found")).alias("n_missing"),
    )
    return counts.withColumn("coverage", F.col("n_found") / F.col("n_files"))


def organize_images(
    splits: DataFrame, images: str, tree: str, image_format: str | None = None
) -> DataFrame:
    """Eagerly copy each split row's image into ``tree`` and report ``copied``, ``missing`` or ``no_label``.

    ``images`` is either a flat folder, which is read without listing it, or a table of files, whose contents are
    not shuffled if the required names are small enough to broadcast. ``target`` is the destination path within the
    tree, with split and label escaped by ``escape_segment``; truncated names are recorded in a lookup table next to
    the tree. The copy is idempotent: a rerun resumes an interrupted run and skips files that are already correct.
    """
    has_label = F.coalesce(F.col("label") != "", F.lit(False))
    target = F.concat_ws(
        "/", escape_segment("split_name"), escape_segment("label"), "image_name"
    )
    required = _wanted_images(splits, image_format)
    copy_plan = materialize(required.withColumn("target", F.when(has_label, target)))
    if not copy_plan.where(is_truncated(F.col("target"))).isEmpty():
        _publish_full_names(copy_plan, tree)
    if is_table(images):
        files = open_files(
            splits.sparkSession, images, recursive=False
        ).withColumnRenamed("filename", "image_name")
        copies = copy_files(join_skewed(files, copy_plan, "image_name"), tree)
        results = copy_plan.join(
            copies.select(*required.columns, "md5"), required.columns, "left"
        )
    else:
        results = copy_files(with_file_location(copy_plan, images, "image_name"), tree)
    is_copied = F.isnotnull("md5")
    return results.select(
        "split_name",
        "label",
        "image_name",
        F.when(~has_label, "no_label")
        .when(is_copied, "copied")
        .otherwise("missing")
        .alias("status"),
        "md5",
        F.when(is_copied, F.col("target")).alias("target"),
    )


def _publish_full_names(copy_plan: DataFrame, tree: str) -> None:
    names = copy_plan.select(
        F.explode(F.array("split_name", "label")).alias("full_name")
    ).distinct()
    folders = names.withColumn("folder", escape_segment("full_name"))
    publish(
        folders.where(is_truncated(F.col("folder"))),
        get_folder_names_path(copy_plan.sparkSession, tree),
    )


def _wanted_images(splits: DataFrame, image_format: str | None) -> DataFrame:
    name_col = image_name("filename", image_format or get_available_formats()[0]).alias(
        "image_name"
    )
    return splits.select("split_name", "label", name_col).distinct()
