"""Extract one normalised RGB image per scan file and build an audit row for every file.

Each image is the scan's middle frame, rescaled to 0..255. Images are named after the scan's base name,
so files that share a name are deduplicated by keeping the lowest eligible path. The ``status`` of a
file is the first that applies:

``not_dicom``       its name does not end in ``.dcm``
``already_exists``  its image is already in the folder, or a lower path with the same name is saved
``error``           its header is unreadable
``wrong_modality``  it is not one of the requested modalities
``no_pixels``       it has no pixel data element
``wrong_rank``      it is in colour, a single-frame tomography scan, or a multi-frame photograph
``error``           its pixel data is truncated or compressed
``saved``           its image was written
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep import storage
from scanprep.formats.pictures import choose_format
from scanprep.functions import scans
from scanprep.functions.names import image_name, is_dicom_name, is_writable_name
from scanprep.operators.joins import fits_broadcast, join_skewed
from scanprep.operators.ordering import first_per_key
from scanprep.schemas import column_names
from scanprep.session import materialize, qualify_path, small_batches
from scanprep.sinks.images import save_images
from scanprep.sources.dicom import read_dicom_images
from scanprep.sources.files import OUTPUT_EXISTS, is_packed

SAVED = "saved"
ALREADY_EXISTS = "already_exists"
UNDECODABLE = "the pixels are cut or compressed"

FILE_STATUS_SCHEMA = (
    "path string, filename string, status string, error string, modality string, sop_class_uid string, "
    "laterality string, patient_name string, has_pixel_array boolean, ndim int"
)
SAVED_IMAGE_SCHEMA = "filename string, path string, frame_index int, height int, width int, rgb_md5 string, output_path string"
IMAGE_METADATA_COLUMNS = ("frame_index", "height", "width", "rgb_md5", "output_path")


def mark_pending(files: DataFrame, images: DataFrame, image_format: str) -> DataFrame:
    """Add each file's ``image_name`` and a ``pending`` flag, true if ``images`` has no file of that name."""
    return mark_pending_by_name(
        files.withColumn("image_name", image_name("filename", image_format)), images
    )


def mark_pending_by_name(df: DataFrame, images: DataFrame) -> DataFrame:
    """Add the ``pending`` flag to a DataFrame with an ``image_name`` column.

    Names are deduplicated before the lookup, so frequent names cause no skew. Bucketed ``images`` are not shuffled.
    """
    return _add_pending_flag(df, _find_pending_names(df, images))


def skip_existing(files: DataFrame, images: DataFrame, image_format: str) -> DataFrame:
    """Return the files whose image is not in ``images``."""
    return (
        mark_pending(files, images, image_format).where("pending").select(files.columns)
    )


def extract_images(
    files: DataFrame,
    folder: str,
    image_format: str | None = None,
    modalities: Sequence[str] = scans.IMAGE_MODALITIES,
    allowlist: DataFrame | None = None,
    resume: bool = True,
    record: Callable[[DataFrame], DataFrame] = materialize,
    known_images: DataFrame | None = None,
) -> DataFrame:
    """Eagerly write the missing images of ``files`` to ``folder`` and return the audit.

    With ``resume``, existing images are never overwritten, so rerunning completes an interrupted run;
    without it, every image is rewritten. ``allowlist`` has a single column, ``filename`` or ``path``,
    and files not listed in it are excluded. ``record`` persists the audit before the first image is
    written and returns the persisted DataFrame. See ``evaluate_files`` for ``known_images``.
    """
    image_format = choose_format(image_format)
    evaluated = evaluate_files(
        files,
        folder,
        image_format,
        modalities,
        allowlist,
        resume,
        known_images=known_images,
    )
    audit = record(build_audit(evaluated, select_saved_image_records(evaluated)))
    save_eligible_images(
        evaluated, folder, image_format, audit.where(F.col("status") == SAVED)
    )
    return audit


def evaluate_files(
    files: DataFrame,
    folder: str,
    image_format: str,
    modalities: Sequence[str] = scans.IMAGE_MODALITIES,
    allowlist: DataFrame | None = None,
    resume: bool = False,
    subfolder: Column | str = "",
    known_images: DataFrame | None = None,
) -> DataFrame:
    """Compute each file's ``status``, ignoring filename collisions, and load its image if it is eligible.

    Each file is opened once and reduced to its middle frame. With ``resume``, files whose image is in
    ``folder`` are not opened. The result is materialized before any image is written, so a retried task cannot
    mistake this run's images for existing ones. Extra ``allowlist`` columns are joined to the files, and
    ``subfolder``, which needs a trailing slash, may use them to build an image's path within ``folder``.

    Files in ``known_images`` are assumed to exist in ``folder``, and storage is checked only for the other names.
    If those are too large to broadcast, a packed archive would need a shuffle, so all its names are checked instead.
    """

    def apply_allowlist(df: DataFrame) -> DataFrame:
        return (
            df
            if allowlist is None
            else join_skewed(df, allowlist.distinct(), allowlist.columns[0])
        )

    folder = qualify_path(files.sparkSession, folder)
    is_dicom = is_dicom_name("filename")
    output_path = image_location(folder, image_format, subfolder)
    path_to_check = output_path if resume and storage.is_folder(folder) else None
    is_known = F.lit(False)
    if known_images is not None:
        named_files = files.withColumn(
            "image_name", F.when(is_dicom, image_name("filename", image_format))
        )
        pending_names = _find_pending_names(named_files, known_images)
        if not is_packed(files) or fits_broadcast(pending_names):
            files = _add_pending_flag(named_files, pending_names).drop("image_name")
            is_known = ~F.col("pending")
    if is_packed(files) and allowlist is not None and not fits_broadcast(allowlist):
        # Extract the frames before the join to avoid shuffling whole volumes.
        images = apply_allowlist(
            materialize(
                read_dicom_images(
                    files, modalities, is_dicom & ~is_known, path_to_check
                )
            )
        )
    else:
        images = read_dicom_images(
            apply_allowlist(files), modalities, is_dicom & ~is_known, path_to_check
        )

    skip_reason = F.when(~is_dicom, "not_dicom").when(
        is_known | (F.col("error") == OUTPUT_EXISTS), ALREADY_EXISTS
    )
    rejection_reason = F.when(F.isnull("error"), rejection(modalities))
    error = F.coalesce(
        F.col("error"),
        F.when(F.col("ndim") < 0, UNDECODABLE),
        F.when(output_path.isNull(), "the image's name cannot be written"),
    )
    status = F.coalesce(
        skip_reason, rejection_reason, F.when(error.isNull(), SAVED).otherwise("error")
    )
    new_cols = {
        "status": status,
        "frame_index": F.shiftright("frames", 1),
        "output_path": output_path,
    }
    evaluated = images.withColumns(new_cols).withColumn(
        "error", F.when(F.col("status") == "error", error)
    )
    with small_batches(files.sparkSession):
        return materialize(evaluated)


def rejection(modalities: Sequence[str]) -> Column:
    """Return the rejection reason for a file with a readable header, or null if there is none."""
    frames = F.col("frames")
    has_wrong_frame_count = F.when(
        F.col("modality") == scans.TOMOGRAPHY, frames == 1
    ).otherwise(frames > 1)
    return scans.rejection_reason(
        modalities, (F.col("samples") > 1) | has_wrong_frame_count
    )


def image_location(
    folder: str, image_format: str, subfolder: Column | str = ""
) -> Column:
    """Build the image's output path from ``filename``, or return null if the name is not writable."""
    name = image_name("filename", image_format)
    return F.when(
        is_writable_name(name), F.concat(F.lit(f"{folder}/"), F.lit(subfolder), name)
    )


def select_saved_image_records(evaluated: DataFrame) -> DataFrame:
    """Return a ``SAVED_IMAGE_SCHEMA`` row for the lowest eligible path of each filename."""
    eligible = evaluated.where(F.col("status") == SAVED).select(
        column_names(SAVED_IMAGE_SCHEMA)
    )
    return first_per_key(eligible, ["filename"], ["path"])


def save_eligible_images(
    evaluated: DataFrame,
    folder: str,
    image_format: str,
    selected: DataFrame | None = None,
) -> None:
    """Write the images of eligible files, optionally only those whose ``path`` is in ``selected``.

    Filename collisions are rare, so the images are anti-joined against the excluded paths. As long as those
    can be broadcast, no pixel data is shuffled.
    """
    folder = qualify_path(evaluated.sparkSession, folder)
    images = evaluated.where(F.col("status") == SAVED)
    if selected is not None:
        excluded = materialize(
            images.select("path").join(selected.select("path"), "path", "left_anti")
        )
        images = images.join(
            F.broadcast(excluded) if fits_broadcast(excluded) else excluded,
            "path",
            "left_anti",
        )
    relative_path = F.substr("output_path", F.lit(len(folder) + 2)).alias("image_name")
    with small_batches(evaluated.sparkSession):
        save_images(
            images.select("height", "width", "grey", relative_path),
            folder,
            image_format,
        )


def build_audit(evaluated: DataFrame, saved_images: DataFrame) -> DataFrame:
    """Resolve each file's final status against the image saved for its filename, and add metadata to saved files."""
    statuses = evaluated.select(column_names(FILE_STATUS_SCHEMA))
    joined = join_skewed(
        statuses,
        saved_images.withColumnRenamed("path", "saved_path"),
        "filename",
        "left",
    )
    is_saved = F.col("path") == F.col("saved_path")
    is_duplicate = F.col("path") > F.col("saved_path")
    resolved_cols = {
        "status": F.when(is_duplicate, ALREADY_EXISTS).otherwise(F.col("status")),
        "error": F.when(is_duplicate, None).otherwise(F.col("error")),
        **{name: F.when(is_saved, F.col(name)) for name in IMAGE_METADATA_COLUMNS},
    }
    return joined.withColumns(resolved_cols).select(
        *statuses.columns, *IMAGE_METADATA_COLUMNS
    )


def _find_pending_names(df: DataFrame, images: DataFrame) -> DataFrame:
    existing_names = images.select(F.col("filename").alias("image_name"))
    return materialize(
        df.select("image_name")
        .distinct()
        .join(existing_names, "image_name", "left_anti")
    )


def _add_pending_flag(df: DataFrame, pending_names: DataFrame) -> DataFrame:
    flagged = join_skewed(
        df, pending_names.withColumn("pending", F.lit(True)), "image_name", "left"
    )
    return flagged.withColumn("pending", F.coalesce("pending", F.isnull("image_name")))
