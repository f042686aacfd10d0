"""Jobs that read an archive's headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanprep import schemas, versions
from scanprep.functions.names import is_dicom_name
from scanprep.functions.scans import MANIFEST_ROUTES
from scanprep.operators.catalog import (
    archive_summary,
    catalog_files,
    filter_suffix,
    merge_catalog,
)
from scanprep.operators.headers import (
    LIST_KEYWORDS,
    column_coverage,
    extract_header_columns,
)
from scanprep.operators.inventory import (
    ADDED,
    INVENTORY_SCHEMA,
    CHANGE_DETECTION_COLUMNS,
    REMOVED,
    UNCHANGED,
    refresh_catalog,
)
from scanprep.operators.ordering import number_rows
from scanprep.operators.profiling import group_counts
from scanprep.operators.volumes import DARK_FRAME_RATIO, frame_quality
from scanprep.session import materialize, qualify_path
from scanprep.sinks.keyed import KeyedTable
from scanprep.sinks.tables import publish, write_table, write_tables
from scanprep.sources.dicom import read_dicom_elements, read_frame_stats
from scanprep.sources.dicom_types import (
    read_nested_elements,
    tag_types,
    normalize_dictionary,
    decode_elements,
    with_keywords,
)
from scanprep.sources.files import open_files
from scanprep.sources.tables import create_empty_table, read_input, read_latest_version


def list_archive(
    spark: SparkSession, archive: str, recursive: bool = True
) -> DataFrame:
    """List every file in an archive with its size, flagging DICOM file names."""
    return open_files(spark, archive, recursive).select(
        "path",
        "filename",
        "size_bytes",
        (~F.col("path").contains("/")).alias("top_level"),
        is_dicom_name("filename").alias("is_dicom"),
        is_dicom_name("filename", case_sensitive=True).alias("is_dicom_strict"),
    )


def catalog_archive(
    spark: SparkSession,
    archive: str,
    out: str,
    limit: int | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Catalog the DICOM files in an archive and write the manifests for downstream jobs.

    Writes ``catalog`` as Parquet and, as CSV, ``catalog_csv``, ``manifests/<route>``, ``unreadable``
    with error messages, and a ``report`` of routes, lateralities and patients. ``limit`` restricts the job to
    the first files in path order, for a trial run. Returns the catalog.
    """
    files = filter_suffix(open_files(spark, archive, recursive))
    if limit is not None:
        selected_paths = number_rows(files.select("path"), ["path"], "position").where(
            F.col("position") < limit
        )
        files = files.join(materialize(selected_paths), "path", "left_semi")
    return _publish_catalog(catalog_files(files), out)


def refresh_archive(
    spark: SparkSession,
    archive: str,
    out: str,
    recursive: bool = True,
    max_removed_share: float = 0.5,
) -> DataFrame:
    """Incrementally refresh an archive's catalog and manifests, reading only new or changed files.

    Writes the same outputs as ``catalog_archive`` and, as CSV, the ``changes`` since the last run and
    ``new_manifests/<route>`` with only the files read in this run. The ``inventory``, which is the next run's
    baseline, is written last, so an interrupted run loses no changes. The first run is a full load.

    Changes are detected by size and modification time, so a replacement that preserves both is missed. If more than
    ``max_removed_share`` of the known files are gone, e.g. because a mount is missing, the job fails before writing.
    Returns the catalog rows with their ``change``, including rows for removed files.
    """
    inventory_path = qualify_path(spark, f"{out}/inventory")
    latest = versions.latest_version(inventory_path)
    schema = StructType.fromDDL(INVENTORY_SCHEMA)
    change = F.col("change")
    inventory = (
        read_latest_version(spark, latest, schema)
        if latest
        else create_empty_table(spark, schema)
    )
    refreshed = materialize(
        refresh_catalog(inventory, open_files(spark, archive, recursive, inventory))
    )
    n_removed, n_known = refreshed.agg(
        F.count_if(change == REMOVED), F.count_if(change != ADDED)
    ).first()
    if n_removed > max_removed_share * n_known:
        raise ValueError(
            f"{n_removed} of {n_known} files have left {archive}; raise max_removed_share to accept that."
        )
    current = refreshed.where(change != REMOVED)
    _publish_catalog(current.drop("change", *CHANGE_DETECTION_COLUMNS), out)
    new_manifests = _build_manifests(
        current.where(change != UNCHANGED).drop("change", *CHANGE_DETECTION_COLUMNS),
        "new_manifests",
    )
    write_tables(
        out,
        changes=refreshed.where(change != UNCHANGED).select("path", "change", "route"),
        **new_manifests,
    )
    write_table(current.drop("change"), inventory_path, "parquet")
    return refreshed.drop(*CHANGE_DETECTION_COLUMNS)


def catalog_report(catalog: DataFrame) -> DataFrame:
    """Count rows per route, rows per laterality and distinct patients, as ``field, value, n``."""
    patients = catalog.agg(
        F.lit("patients").alias("field"), F.count_distinct("patient_id").alias("n")
    )
    counts = group_counts(
        catalog.unpivot([], ["route", "laterality"], "field", "value"),
        ["field", "value"],
    )
    return counts.unionByName(patients, allowMissingColumns=True)


def export_headers(
    spark: SparkSession, archive: str, out: str, types: str | None = None
) -> DataFrame:
    """Export every header element of an archive's DICOM files, so they can be queried without the archive.

    Types for implicit VR files come from the archive's explicit VR files, or from ``types``, a table with one
    ``vr`` per ``tag``. If that table also has a ``keyword`` column, as the DICOM data dictionary does, it supplies
    the keywords that the library cannot resolve. Writes ``headers`` as Parquet, with one row per file and element as
    in ``read_dicom_elements``, and the CSV table ``unreadable`` with error messages. Returns the headers.
    """
    dictionary = (
        None if types is None else normalize_dictionary(read_input(spark, types))
    )
    provided_types = None if types is None else materialize(tag_types(dictionary))
    elements = read_dicom_elements(
        filter_suffix(open_files(spark, archive)), provided_types
    )
    write_tables(
        out, unreadable=elements.where(F.isnotnull("error")).select("path", "error")
    )
    headers = elements.where(F.isnull("error")).select(
        "path", "tag", "keyword", "raw_value", "value"
    )
    return publish(
        headers if types is None else with_keywords(headers, dictionary),
        f"{out}/headers",
    )


def export_typed_headers(
    spark: SparkSession, archive: str, out: str, types: str | None = None
) -> DataFrame:
    """Export full DICOM headers, including nested sequences, as queryable string and numeric values.

    Types for implicit VR files are inferred from the archive's explicit VR files. As a fallback for other tags,
    ``types`` may point to a table of ``tag`` and ``vr``, such as the ``tag_types`` of another archive. Writes
    ``typed_headers`` and ``tag_types`` as Parquet, and ``unknown_tags`` and ``unreadable`` as CSV.
    Returns the typed headers, one row per file and ``location``; see ``sources.dicom_types``.
    """
    elements = materialize(
        read_nested_elements(filter_suffix(open_files(spark, archive)))
    )
    known_types = tag_types(elements)
    if types is not None:
        provided_types = tag_types(
            normalize_dictionary(read_input(spark, types))
        ).select("tag", "vr", F.lit(0), F.lit(0))
        known_types = known_types.union(
            provided_types.join(known_types, "tag", "left_anti")
        )
    typed_headers = publish(
        decode_elements(elements, publish(known_types, f"{out}/tag_types")),
        f"{out}/typed_headers",
    )
    unknown_tags = typed_headers.where(F.isnull("vr")).groupBy(
        F.substring("location", -8, 8).alias("tag")
    )
    write_tables(
        out,
        unknown_tags=unknown_tags.agg(
            F.count("*").alias("n_rows"), F.min("path").alias("first_path")
        ),
        unreadable=elements.where(F.isnotnull("error")).select("path", "error"),
    )
    return typed_headers


def tabulate_headers(
    spark: SparkSession,
    archive: str,
    out: str,
    keywords: Sequence[str],
    types: str | None = None,
    lists: Sequence[str] = LIST_KEYWORDS,
) -> DataFrame:
    """Export selected header elements as one row per file, with typed columns for dates, times, ages and numbers.

    A keyword may be a tag of eight hex digits, whose type comes from ``types``: a data dictionary, or the
    ``tag_types`` inferred by ``export_typed_headers``. Writes ``header_table`` as Parquet (see
    ``extract_header_columns``) and ``header_coverage`` as CSV, with each column's counts of valid, malformed and
    missing values. Returns the header table.
    """
    provided_types = (
        None
        if types is None
        else materialize(tag_types(normalize_dictionary(read_input(spark, types))))
    )
    files = filter_suffix(open_files(spark, archive))
    header_table = publish(
        extract_header_columns(files, keywords, provided_types, lists),
        f"{out}/header_table",
    )
    write_tables(out, header_coverage=column_coverage(header_table))
    return header_table


def profile_frames(
    spark: SparkSession, archive: str, out: str, dark_share: float = DARK_FRAME_RATIO
) -> DataFrame:
    """Profile every frame of every scan to detect blank frames, dark frames and unusable middle frames.

    Large volumes are split across tasks by frame range, and files without decodable pixels are skipped.
    Writes ``frame_stats`` as Parquet and the volumes with blank or dark frames to the CSV table
    ``doubtful_volumes``; see ``frame_quality``. Returns one row per frame.
    """
    stats = read_frame_stats(filter_suffix(open_files(spark, archive)))
    columns = [
        "path",
        "frame_index",
        "is_middle",
        "min_value",
        "max_value",
        "mean_value",
    ]
    frames = publish(stats.select(columns), f"{out}/frame_stats")
    write_tables(
        out,
        doubtful_volumes=frame_quality(frames, dark_share).where(
            F.col("n_blank") + F.col("n_dark") > 0
        ),
    )
    return frames


def summarize_bucket(spark: SparkSession, bucket: str) -> DataFrame:
    """Count a bucket's objects, eyes, patients, and files per modality and SOP class."""
    return archive_summary(open_files(spark, bucket))


def get_catalog_table(spark: SparkSession, table: str) -> KeyedTable:
    """Return the catalog table, keyed by file name for upserts."""
    return KeyedTable(spark, table, schemas.CATALOG_FIELDS, ["filename"])


def update_catalog(spark: SparkSession, bucket: str, table: str) -> DataFrame:
    """Upsert the headers of a bucket's files into a stored catalog.

    Returns the catalog with the ``action`` taken for each file.
    """
    return merge_catalog(get_catalog_table(spark, table), open_files(spark, bucket))


def _publish_catalog(df: DataFrame, out: str) -> DataFrame:
    catalog = publish(df, f"{out}/catalog")
    write_tables(
        out,
        catalog_csv=catalog.drop("error"),
        unreadable=catalog.where(F.col("route") == "error").select("path", "error"),
        report=catalog_report(catalog),
        **_build_manifests(catalog, "manifests"),
    )
    return catalog


def _build_manifests(catalog: DataFrame, folder: str) -> dict[str, DataFrame]:
    entries = catalog.drop("error")
    return {
        f"{folder}/{route}": entries.where(F.col("route") == route).drop("route")
        for route in MANIFEST_ROUTES
    }
