"""End-to-end pipeline from raw scans and diagnosis workbooks to a training-ready image folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep import schemas, storage
from scanprep.formats.pictures import choose_format
from scanprep.functions.scans import TOMOGRAPHY, is_oct_image
from scanprep.operators.extraction import extract_images
from scanprep.operators.labels import select_valid_diagnoses, first_label_per_file
from scanprep.operators.ordering import first_per_key
from scanprep.operators.splits import (
    MIN_SAMPLES,
    RATIOS,
    SEED,
    SPLIT_NAMES,
    validate_ratios,
)
from scanprep.plans.audit_trail import AuditTrail
from scanprep.plans.catalog import catalog_archive
from scanprep.plans.dataset import organize_release, release_dataset
from scanprep.plans.image_index import ImageIndex
from scanprep.plans.labels import import_workbooks
from scanprep.plans.settings import pin_settings
from scanprep.session import qualify_path, run_concurrently
from scanprep.sinks.tables import publish
from scanprep.sources.files import is_table, open_files, scan_files
from scanprep.sources.tables import read_latest_version


def archive_to_image_tree(
    spark: SparkSession,
    archive: str,
    workbooks: str,
    out: str,
    ratios: Sequence[float] = RATIOS,
    min_samples: int = MIN_SAMPLES,
    seed: int = SEED,
    image_format: str | None = None,
) -> DataFrame:
    """Catalog, label, extract and split an archive's tomography scans into ``out/dataset/tree``.

    The archive is listed once, into ``listing.parquet``. The steps write to ``scans``, ``diagnoses``,
    ``extraction`` and ``dataset`` under ``out``, and each leaves a mark when it is finished. After a stop,
    the same call goes on with the unfinished steps. Returns, per label, its files, their numbers in each
    split, and the images placed and missing.
    """
    validate_ratios(ratios)
    out, image_format = qualify_path(spark, out), choose_format(image_format)
    pin_settings(
        out,
        archive=qualify_path(spark, archive),
        workbooks=qualify_path(spark, workbooks),
        ratios=list(ratios),
        min_samples=min_samples,
        seed=seed,
        image_format=image_format,
    )
    listing_path = archive if is_table(archive) else f"{out}/listing.parquet"

    def read_output(name: str) -> DataFrame:
        return read_latest_version(spark, f"{out}/{name}")

    def catalog() -> None:
        if not is_table(archive):
            publish(scan_files(spark, archive), listing_path)
        tomography_df = catalog_archive(spark, listing_path, f"{out}/scans").where(
            is_oct_image()
        )
        publish(
            first_per_key(tomography_df.drop("route", "error"), ["filename"], ["path"]),
            f"{out}/scans/chosen",
        )

    def diagnoses() -> None:
        import_workbooks(spark, workbooks, f"{out}/diagnoses")

    def extract() -> None:
        files_df = open_files(spark, listing_path)
        allowlist_df = read_output("scans/chosen").select("path")
        images_path = f"{out}/extraction/images"
        trail = AuditTrail(spark, f"{out}/extraction")
        options = {
            "record": trail.begin,
            "known_images": ImageIndex(spark, f"{out}/extraction").for_resuming(),
        }
        trail.finish(
            extract_images(
                files_df,
                images_path,
                image_format,
                [TOMOGRAPHY],
                allowlist_df,
                **options,
            )
        )

    def split() -> None:
        df = first_label_per_file(
            read_output("scans/chosen"),
            select_valid_diagnoses(read_output("diagnoses/records")),
        )
        labelled_df = publish(
            df.select(schemas.column_names(schemas.SPLIT_FILE)),
            f"{out}/dataset/labelled",
        )
        release_dataset(labelled_df, f"{out}/dataset", ratios, min_samples, seed)

    def organize() -> None:
        splits_path = f"{out}/dataset/splits"
        images_path = f"{out}/extraction/images"
        copy_status_df = organize_release(
            spark, splits_path, images_path, f"{out}/dataset", image_format
        )
        publish(
            _build_summary(read_output("dataset/labelled"), copy_status_df),
            f"{out}/dataset/summary",
        )

    for independent_steps in ((catalog, diagnoses), (extract, split), (organize,)):
        run_concurrently(
            spark, [partial(_run_once, step, out) for step in independent_steps]
        )
    return read_output("dataset/summary")


def _run_once(step: Callable[[], None], out: str) -> None:
    marker_path = f"{out}/_finished/{step.__name__}"
    if not storage.is_file(marker_path):
        step()
        storage.write_file(marker_path, b"")


def _build_summary(labelled_df: DataFrame, copy_status_df: DataFrame) -> DataFrame:
    counts_df = copy_status_df.groupBy("label").agg(
        *(
            F.count_if(F.col("split_name") == name).alias(f"n_{name}")
            for name in SPLIT_NAMES
        ),
        F.count_if(F.col("status") == "copied").alias("n_images"),
        F.count_if(F.col("status") == "missing").alias("n_missing"),
    )
    return (
        labelled_df.groupBy("label")
        .agg(F.count("*").alias("n_files"))
        .join(counts_df, "label", "left")
        .fillna(0)
    )
