"""Transforms, augmentation and tensor conversion for an images DataFrame; see ``sources.images``.

A file that is not a valid image produces one row with an ``error``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.functions.numbers import seeded_hash
from scanprep.operators.joins import join_skewed
from scanprep.operators.sampling import first_draws
from scanprep.operators.splits import SEED
from scanprep.pixels import to_image_columns
from scanprep.session import materialize
from scanprep.sources.images import (
    IMAGE_SCHEMA,
    validate_images,
    map_images,
    filter_valid_images,
)

SPARE_CANDIDATES = 8

Transform = Callable[[np.ndarray], np.ndarray]
RandomTransform = Callable[[np.ndarray, np.random.Generator], "np.ndarray | tuple"]


def apply_transforms(
    images: DataFrame, transforms: Mapping[str, Transform | None] | None = None
) -> DataFrame:
    """Return one row per image and named ``transform``, each applied to the original. None is a no-op."""
    transforms = dict(transforms or {"Original": None})

    def transform_image(image: np.ndarray) -> Iterator[tuple]:
        for name, transform in transforms.items():
            yield name, *to_image_columns(
                image if transform is None else transform(image.copy())
            )

    return map_images(images, transform_image, f"transform string, {IMAGE_SCHEMA}")


def augment(
    images: DataFrame,
    transform: RandomTransform,
    key: str = "path",
    copies: int = 5,
    seed: int = SEED,
    draws: str | None = None,
) -> DataFrame:
    """Generate ``copies`` random variants of each original image, numbered in the ``copy`` column.

    ``transform(image, rng)`` returns an image. To record its sampled parameters, pass their schema as
    ``draws`` and return their values after the image. The generator is seeded from ``seed`` and the
    row's ``key``, so a retried task produces the same variants.
    """

    def augment_image(image: np.ndarray, row_seed: int) -> Iterator[tuple]:
        rng = np.random.default_rng(row_seed % 2**64)
        for copy_index in range(copies):
            result = transform(image.copy(), rng)
            variant, *sampled_params = result if draws else (result,)
            yield copy_index, *to_image_columns(variant), *sampled_params

    schema = f"copy int, {IMAGE_SCHEMA}" + (f", {draws}" if draws else "")
    return map_images(
        images, augment_image, schema, [seeded_hash(seed, "augment", key)]
    )


def to_tensor(images: DataFrame, layout: str = "CHW") -> DataFrame:
    """Replace each image with its ``shape`` and a flattened ``tensor`` of floats from 0 to 1.

    ``CHW`` is channels-first, for model input; ``HWC`` is channels-last, for display.
    """
    if layout not in ("CHW", "HWC"):
        raise ValueError(f"The layout is CHW or HWC, not {layout!r}.")

    def convert_image(image: np.ndarray) -> Iterator[tuple]:
        pixels = image.transpose(2, 0, 1) if layout == "CHW" else image
        yield pixels.shape, pixels.ravel() / np.float32(255)

    return map_images(images, convert_image, "shape array<int>, tensor array<float>")


def sample_images(
    images: DataFrame,
    sampler: Callable[..., DataFrame],
    per_class: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample from the valid images, keeping any columns that the sampler adds.

    ``sampler(df, key=..., seed=...)`` is a function from ``operators.sampling`` that selects at most
    ``per_class`` rows per class. Validating an image requires decoding it, but the sampling order is known
    from the paths. Only the first few candidates of each class are therefore validated, falling back to
    the whole class if too many are corrupt. The result is the same as validating every image.
    """
    eligible = images.where(F.isnull("error"))
    limit = per_class + SPARE_CANDIDATES
    candidate_paths = materialize(
        first_draws(eligible.select("path", "label"), "label", "path", limit, seed)
    )
    candidates = materialize(eligible.join(candidate_paths, "path", "left_semi"))
    validated = materialize(validate_images(candidates))
    needs_fallback = (F.count("*") == limit) & (
        F.count_if(F.isnull("error")) < per_class
    )
    fallback_classes = (
        validated.groupBy("label").agg(needs_fallback.alias("is_open")).where("is_open")
    )
    if not fallback_classes.isEmpty():
        fallback_rows = join_skewed(eligible, fallback_classes, "label", "left_semi")
        candidates = eligible
        validated = materialize(
            validated.unionByName(validate_images(fallback_rows)).distinct()
        )
    sampled = materialize(
        sampler(
            filter_valid_images(validated).select("path", "label"),
            key="path",
            seed=seed,
        )
    )
    return candidates.join(sampled.drop("label"), "path")
