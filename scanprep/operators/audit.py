"""Operators for the audit log of previous extraction runs.

Each ``audit_id`` identifies one extraction attempt (a *visit*); rows that share it are duplicates. A null
filename means the file was skipped. The logged status is ignored because it also marks rejected files as saved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.functions import scans
from scanprep.functions.numbers import zero_if_null
from scanprep.operators.ordering import first_per_key

VISIT_SCHEMA = (
    "filename string, audit_id bigint, run_name string, logged_at timestamp, modality string, "
    "has_pixel_array boolean, ndim int"
)


def is_successful() -> Column:
    """Return whether a visit produced an image. Never null."""
    return F.isnotnull("filename") & (scans.logged_eligibility() == scans.ELIGIBLE)


def outcome() -> Column:
    """Classify a visit as ``skipped``, ``saved`` or ``rejected``."""
    return (
        F.when(F.isnull("filename"), "skipped")
        .when(is_successful(), "saved")
        .otherwise("rejected")
    )


def add_image_eligibility(
    df: DataFrame, modalities: Sequence[str] = scans.IMAGE_MODALITIES
) -> DataFrame:
    """Add ``reason`` and the ``eligible`` flag, checking modality, pixel presence and array rank in that order."""
    with_reason = df.withColumn("reason", scans.logged_eligibility(modalities))
    return with_reason.withColumn("eligible", F.col("reason") == scans.ELIGIBLE)


def latest_file_states(visits: DataFrame) -> DataFrame:
    """Return each file's latest visit (highest ``audit_id`` on ties), with ``n_visits`` and ``first_logged_at``."""
    details = F.struct(*(name for name in visits.columns if name != "filename"))
    states = visits.groupBy("filename").agg(
        F.max_by(details, F.struct("logged_at", "audit_id")).alias("latest"),
        F.count("*").alias("n_visits"),
        F.min("logged_at").alias("first_logged_at"),
    )
    return states.select("filename", "latest.*", "n_visits", "first_logged_at")


def extraction_backlog(catalog: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the catalog's photographs and OCT images that have not been extracted successfully."""
    images = catalog.where(scans.is_photograph() | scans.is_oct_image()).select(
        "filename", "modality", "row_id"
    )
    visits_by_file = audit.dropna(subset=["filename"]).groupBy("filename")
    visit_stats = visits_by_file.agg(
        F.count_distinct("audit_id").alias("n_visits"),
        F.max("logged_at").alias("last_logged_at"),
        F.bool_or(is_successful()).alias("done"),
    )
    candidates = first_per_key(images, ["filename"], ["row_id"]).join(
        visit_stats, "filename", "left"
    )
    state = (
        F.when(F.isnull("n_visits"), "never_visited")
        .otherwise("rejected")
        .alias("state")
    )
    pending_files = candidates.where(~F.col("done").eqNullSafe(True))
    return pending_files.select(
        "row_id",
        "filename",
        "modality",
        state,
        zero_if_null("n_visits"),
        "last_logged_at",
    )


def hourly_progress(visits: DataFrame) -> DataFrame:
    """Count visits per run and UTC hour, in total and by the ``outcome`` column."""
    # Avoid date_trunc, which depends on the session time zone.
    micros = F.unix_micros("logged_at")
    hour_start = F.timestamp_micros(
        micros - F.pmod(micros, F.lit(3_600_000_000))
    ).alias("hour_start")
    return visits.groupBy("run_name", hour_start).agg(
        F.count("*").alias("n_visits"),
        *(
            F.count_if(F.col("outcome") == name).alias(f"n_{name}")
            for name in ("skipped", "saved", "rejected")
        ),
    )
