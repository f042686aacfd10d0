"""Jobs that read a ``split/label/image`` folder. See ``read_image_folder`` for ``escaped`` and ``formats``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.operators.images import sample_images, to_tensor
from scanprep.operators.joins import join_skewed
from scanprep.operators.labels import class_index
from scanprep.operators.sampling import balanced_batches, sample_per_class
from scanprep.operators.scoring import BATCH_SIZE
from scanprep.operators.splits import SEED
from scanprep.operators.training import EPOCHS
from scanprep.session import materialize
from scanprep.sinks.tables import publish, write_tables
from scanprep.sources.images import (
    validate_images,
    read_image_folder,
    get_image_errors,
    filter_valid_images,
)


def index_images(
    spark: SparkSession,
    tree: str,
    out: str,
    escaped: bool = False,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Load an image folder as a labelled dataset with class indexes, dimensions and pixel digests.

    Writes the CSV tables ``classes`` (the label-to-index mapping) and ``unusable_files``.
    """
    validated_df = validate_images(read_image_folder(spark, tree, formats, escaped))
    validated_df = materialize(
        validated_df.select(
            "path", "split_name", "label", "height", "width", "rgb_md5", "error"
        )
    )
    classes_df = materialize(class_index(filter_valid_images(validated_df)))
    write_tables(out, classes=classes_df, unusable_files=get_image_errors(validated_df))
    return join_skewed(filter_valid_images(validated_df), classes_df, "label")


def sample_sheet(
    spark: SparkSession,
    tree: str,
    per_class: int = 1,
    class_range: Sequence[int] | None = None,
    seed: int = SEED,
    escaped: bool = False,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Randomly sample images from every class, or from a range of class indexes, as channel-last tensors."""
    images_df = read_image_folder(spark, tree, formats, escaped)
    sampler = partial(
        sample_per_class, label_col="label", n=per_class, class_range=class_range
    )
    sampled_df = sample_images(images_df, sampler, per_class, seed)
    height, width = (
        F.get("shape", axis).alias(name)
        for axis, name in enumerate(("height", "width"))
    )
    return to_tensor(sampled_df, "HWC").select(
        "label", "class_index", "draw", "path", height, width, "tensor"
    )


def plan_batches(
    spark: SparkSession,
    tree: str,
    out: str,
    batch_size: int = BATCH_SIZE,
    epochs: int = EPOCHS,
    seed: int = SEED,
    escaped: bool = False,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Assign valid training images to class-balanced batches that define the read order for training.

    Writes ``batches`` as Parquet, sorted by ``epoch``, ``batch`` and ``slot``, and the CSV table ``unusable_files``
    for the train split. Images in other splits are not opened. Returns the batches; see ``balanced_batches``.
    """
    train_df = read_image_folder(spark, tree, formats, escaped).where(
        F.col("split_name") == "train"
    )
    validated_df = materialize(
        validate_images(train_df).select("path", "label", "error")
    )
    write_tables(out, unusable_files=get_image_errors(validated_df))
    batches_df = balanced_batches(
        filter_valid_images(validated_df), "label", "path", batch_size, epochs, seed
    )
    return publish(batches_df.orderBy("epoch", "batch", "slot"), f"{out}/batches")
