"""Jobs that export a transformed copy of a ``split/label/image`` folder as ready-to-load PNG files.

The output folder contains only images. The settings and the CSV table ``unusable_files`` are written to the
sibling folder ``<out>_report``. Rerunning with different settings is rejected because it would leave stale images.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep import storage
from scanprep.functions.names import has_suffix, is_writable_path
from scanprep.operators.images import (
    RandomTransform,
    Transform,
    apply_transforms,
    augment,
)
from scanprep.operators.splits import SEED
from scanprep.plans.settings import pin_settings
from scanprep.session import materialize, qualify_path
from scanprep.sinks.images import write_images
from scanprep.sinks.tables import write_tables
from scanprep.sources.images import (
    validate_images,
    decode_images,
    read_image_folder,
    get_image_errors,
    filter_valid_images,
)
from scanprep.transforms import BY_NAME, MIRROR_AND_SHIFT_DRAWS, mirror_and_shift


def export_augmented_tree(
    spark: SparkSession,
    tree: str,
    out: str,
    transform: RandomTransform | None = None,
    copies: int = 5,
    seed: int = SEED,
    draws: str | None = None,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Export a dataset with randomly augmented copies of each training image, leaving the other splits unchanged.

    See ``augment`` for ``transform`` and ``draws``; the default mirrors the image and shifts its brightness. Copy 0 of
    ``train/a/x.png`` is written to ``train/a/0/x.png``. Returns each file's source ``path``, ``copy``, ``target`` and
    sampled parameters (null outside the train split), plus the dimensions and digest read back from the output.
    """
    if transform is None:
        transform = mirror_and_shift
        draws = MIRROR_AND_SHIFT_DRAWS
    out = qualify_path(spark, out)
    pin_settings(
        f"{out}_report", tree=qualify_path(spark, tree), copies=copies, seed=seed
    )
    images_df = read_image_folder(spark, tree, formats)
    is_train = F.col("split_name") == "train"
    augmented_df = augment(
        images_df.where(is_train), transform, copies=copies, seed=seed, draws=draws
    )
    unchanged_df = decode_images(images_df.where(~is_train)).withColumn(
        "copy", F.lit(0)
    )
    copy_path = F.array_join(
        F.array_insert(F.split("path", "/", 3), 3, F.col("copy").cast("string")), "/"
    )
    output_df = augmented_df.unionByName(unchanged_df, allowMissingColumns=True)
    written_df = _write_tree(
        output_df, F.when(is_train, copy_path).otherwise(F.col("path")), out
    )
    param_cols = [
        name for name in augmented_df.columns if name not in unchanged_df.columns
    ]
    return _join_image_metadata(
        written_df.select("path", "copy", "target", *param_cols),
        _read_written_images(spark, out),
    )


def export_transformed_trees(
    spark: SparkSession,
    tree: str,
    out: str,
    transforms: Sequence[str] | Mapping[str, Transform | None] = ("Original",),
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Export one copy of an image folder per named transform to ``out/<name>``.

    ``transforms`` either maps names to functions (see ``apply_transforms``) or lists built-in transforms by name:
    Original, mirror, invert, turn, resized. Returns each file's source ``path``, ``transform`` and ``target``,
    plus the dimensions and digest read back from the output.
    """
    if not isinstance(transforms, Mapping):
        transforms = {name: BY_NAME[name] for name in transforms}
    if not transforms or any(
        "/" in name or name in ("", ".", "..") for name in transforms
    ):
        raise ValueError(
            "There must be a transform, and each must have the name of a folder."
        )
    out = qualify_path(spark, out)
    pin_settings(
        f"{out}_report", tree=qualify_path(spark, tree), transforms=sorted(transforms)
    )
    transformed_df = apply_transforms(
        read_image_folder(spark, tree, formats), transforms
    )
    written_df = _write_tree(transformed_df, F.concat_ws("/", "transform", "path"), out)
    metadata_df = reduce(
        DataFrame.union,
        (_read_written_images(spark, out, f"{name}/") for name in transforms),
    )
    return _join_image_metadata(
        written_df.select("path", "transform", "target"), metadata_df
    )


def _write_tree(df: DataFrame, path_col: Column, out: str) -> DataFrame:
    """Write each image to its target path, appending ``.png`` if needed, and report unusable files."""
    targets_df = df.withColumn(
        "target",
        F.concat_ws("", path_col, F.when(~has_suffix(path_col, ".png"), ".png")),
    )
    path_error = F.when(
        ~is_writable_path(F.col("target")), "its path cannot be written"
    )
    written_df = write_images(
        targets_df.withColumn("error", F.coalesce("error", path_error)),
        out,
        "png",
        "target",
    )
    write_tables(
        f"{out}_report", unusable_files=get_image_errors(written_df).distinct()
    )
    return filter_valid_images(written_df)


def _read_written_images(
    spark: SparkSession, out: str, subfolder: str = ""
) -> DataFrame:
    storage.make_folder(f"{out}/{subfolder}")
    images_df = filter_valid_images(
        validate_images(read_image_folder(spark, f"{out}/{subfolder}", ["png"]))
    )
    return images_df.select(
        F.concat(F.lit(subfolder), "path").alias("target"), "height", "width", "rgb_md5"
    )


def _join_image_metadata(df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    return materialize(
        df.join(metadata_df, "target", "left").select(
            *df.columns, "height", "width", "rgb_md5"
        )
    )
