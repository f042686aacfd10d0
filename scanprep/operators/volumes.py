"""The extraction steps for pixels that are held in a table, as array expressions.

A row is one frame of a volume, as ``read_dicom_pixels`` gives it: ``frames``, ``height``, ``width``,
``samples``, ``frame_index`` and the row-major ``values``. Extraction from files does the same in NumPy,
with equal results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.operators.joins import join_skewed
from scanprep.session import materialize

DARK_FRAME_RATIO = 0.25


def pixel_stats(frames: DataFrame, key: str = "path") -> DataFrame:
    """The ``min_value`` and ``max_value`` of each volume."""
    extremes = [
        F.min(F.array_min("values")).alias("min_value"),
        F.max(F.array_max("values")).alias("max_value"),
    ]
    return frames.groupBy(key).agg(*extremes)


def frame_quality(stats: DataFrame, dark_share: float = DARK_FRAME_RATIO) -> DataFrame:
    """Each volume's blank and dark frames, from stored ``read_frame_stats``, and whether its middle one is usable.

    A blank frame is constant. Another is dark if its mean lies less than ``dark_share`` of the way from the
    volume's lowest value to the volume's mean.
    """
    low = F.min("min_value")
    bars = stats.groupBy("path").agg(
        (low + dark_share * (F.avg("mean_value") - low)).alias("dark_below")
    )
    is_blank = F.col("min_value") == F.col("max_value")
    is_dark = ~is_blank & (F.col("mean_value") < F.col("dark_below"))
    return (
        join_skewed(stats, materialize(bars), "path")
        .groupBy("path")
        .agg(
            F.count("*").alias("frames"),
            F.count_if(is_blank).alias("n_blank"),
            F.count_if(is_dark).alias("n_dark"),
            F.bool_or(F.col("is_middle") & ~is_blank & ~is_dark).alias(
                "middle_is_usable"
            ),
        )
    )


def middle_slice(frames: DataFrame) -> DataFrame:
    """Keep each volume's frame ``frames // 2``, counted from 0."""
    return frames.where(F.col("frame_index") == F.shiftright("frames", 1))


def normalize_pixels(images: DataFrame) -> DataFrame:
    """Stretch each row's values to 0..255, truncating. Constant values become 0."""
    low, span = F.col("_low"), F.col("_span")
    ranged = images.withColumn("_low", F.array_min("values").cast("double"))
    ranged = ranged.withColumn("_span", F.array_max("values") - low)
    stretched = F.transform(
        "values", lambda value: ((value - low) / span * 255).cast("int")
    )
    values = F.when(span > 0, stretched).otherwise(
        F.array_repeat(F.lit(0), F.array_size("values"))
    )
    return ranged.withColumn("values", values).drop("_low", "_span")


def gray_to_rgb(images: DataFrame) -> DataFrame:
    """Repeat each grey value in three channels. Colour rows stay as they are."""
    is_grey = F.col("samples") == 1
    tripled = F.flatten(F.transform("values", lambda value: F.array_repeat(value, 3)))
    return images.withColumns(
        {
            "values": F.when(is_grey, tripled).otherwise(F.col("values")),
            "samples": F.when(is_grey, 3).otherwise(F.col("samples")),
        }
    )
