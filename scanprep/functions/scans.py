"""Expressions that derive scan type, eye, patient and image extraction eligibility from header columns.

The expressions read the standard columns ``modality``, ``sop_class_uid``, ``laterality``,
``has_pixel_array`` and ``ndim``. Comparisons are exact and case-sensitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# DICOM codes: ophthalmic tomography and photography, and the SOP class of a tomography image.
TOMOGRAPHY = "OPT"
PHOTOGRAPHY = "OP"
OCT_IMAGE_SOP_CLASS = "1.2.840.10008.5.1.4.1.1.77.1.5.4"

IMAGE_MODALITIES = (TOMOGRAPHY, PHOTOGRAPHY)
MANIFEST_ROUTES = ("op", "opt_image", "opt_other")
UNKNOWN = "Unknown"
ELIGIBLE = "eligible"


def is_photograph() -> Column:
    return F.col("modality") == PHOTOGRAPHY


def is_oct_image() -> Column:
    return (F.col("modality") == TOMOGRAPHY) & (
        F.col("sop_class_uid") == OCT_IMAGE_SOP_CLASS
    )


def route() -> Column:
    """Return a scan's target manifest: ``op``, ``opt_image`` or ``opt_other``, or ``unrouted`` if none applies."""
    return (
        F.when(is_photograph(), "op")
        .when(is_oct_image(), "opt_image")
        .when(F.col("modality") == TOMOGRAPHY, "opt_other")
        .otherwise("unrouted")
    )


def eye() -> Column:
    """Return ``left`` if the laterality contains an L, else ``right`` if it contains an R, else ``other``."""
    laterality = F.col("laterality")
    return (
        F.when(laterality.contains("L"), "left")
        .when(laterality.contains("R"), "right")
        .otherwise("other")
    )


def name_part(patient_name: Column | str, position: int) -> Column:
    """Return the component of a ``patient^doctor`` name at 1-based ``position``, or an empty string if missing."""
    return F.split_part(
        F.coalesce(patient_name, F.lit("")), F.lit("^"), F.lit(position)
    )


def rejection_reason(modalities: Sequence[str], has_wrong_rank: Column) -> Column:
    """Return the first reason a scan is ineligible for image extraction, or null if it is eligible."""
    return (
        F.when(~F.col("modality").isin(*modalities).eqNullSafe(True), "wrong_modality")
        .when(~F.col("has_pixel_array").eqNullSafe(True), "no_pixels")
        .when(has_wrong_rank, "wrong_rank")
    )


def logged_eligibility(modalities: Sequence[str] = IMAGE_MODALITIES) -> Column:
    """Return ``eligible`` or the rejection reason. The logged ``ndim`` must be 3 for tomography, 2 for photographs."""
    expected_rank = F.when(F.col("modality") == TOMOGRAPHY, 3).otherwise(2)
    return F.coalesce(
        rejection_reason(modalities, ~F.col("ndim").eqNullSafe(expected_rank)),
        F.lit(ELIGIBLE),
    )
