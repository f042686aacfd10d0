"""Operators to build and query the catalog, which has one row of header values per scan file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions import scans
from scanprep.functions.names import DICOM_SUFFIX, has_suffix, is_dicom_name
from scanprep.functions.numbers import total
from scanprep.operators.joins import join_skewed
from scanprep.operators.ordering import first_per_key, descending_key, number_rows
from scanprep.session import checkpoint, materialize
from scanprep.sinks.keyed import KeyedTable
from scanprep.sources.dicom import read_dicom_catalog, read_tag_numbers
from scanprep.sources.files import with_file_digests, is_packed
from scanprep.sources.tables import create_small_table

# Catalog header fields and their defaults for missing values.
FIELD_DEFAULTS = {
    "patient_id": "",
    "sop_class_uid": scans.UNKNOWN,
    "modality": scans.UNKNOWN,
    "laterality": scans.UNKNOWN,
}


def filter_suffix(
    files: DataFrame,
    suffix: str = DICOM_SUFFIX,
    case_sensitive: bool = False,
    invert: bool = False,
    name_col: str = "filename",
) -> DataFrame:
    """Keep files whose name ends with ``suffix``, or exclude them if ``invert`` is set."""
    matches = has_suffix(name_col, suffix, case_sensitive)
    return files.where(~matches if invert else matches)


def filter_allowlist(
    files: DataFrame, allowlist: DataFrame, on: str = "filename"
) -> DataFrame:
    """Keep files listed in ``allowlist``. Duplicate allowlist entries have no effect."""
    return join_skewed(files, allowlist.select(on).distinct(), on, "left_semi")


def project_fields(
    df: DataFrame,
    fields: Sequence[str],
    defaults: Mapping[str, object] | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and rename fields, filling nulls and missing columns from ``defaults`` where provided."""
    defaults, rename = defaults or {}, rename or {}

    def resolve_field(name: str) -> Column:
        if name not in defaults:
            return F.col(name)
        return (
            F.coalesce(name, F.lit(defaults[name]))
            if name in df.columns
            else F.lit(defaults[name])
        )

    return df.select(
        [resolve_field(name).alias(rename.get(name, name)) for name in fields]
    )


def parse_patient_name(
    df: DataFrame, name_col: str = "patient_name", laterality_col: str = "laterality"
) -> DataFrame:
    """Add ``patient_id`` and ``doctor_id`` from ``patient^doctor``, and ``record_name`` as ``patient-eye``."""
    patient_id = scans.name_part(name_col, 1)
    record_name = F.concat(
        patient_id, F.lit("-"), F.coalesce(laterality_col, F.lit(""))
    )
    return df.withColumns(
        {
            "patient_id": patient_id,
            "doctor_id": scans.name_part(name_col, 2),
            "record_name": record_name,
        }
    )


def route_modality(catalog: DataFrame) -> DataFrame:
    """Fill null header fields with defaults and add ``route``, which identifies each row's target manifest."""
    return project_fields(catalog, catalog.columns, FIELD_DEFAULTS).withColumn(
        "route", scans.route()
    )


def catalog_files(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Read DICOM headers into catalog rows with a ``route``. Supports batch and streaming input.

    The patient ID is parsed from the name tag because devices write their own number to the ID tag.
    Unreadable files get the route ``error``, null header fields and the failure reason in ``error``.
    """
    headers = read_dicom_catalog(filter_suffix(files))
    routed = route_modality(
        headers.withColumn("patient_id", scans.name_part("patient_name", 1))
    )
    is_readable = F.isnull("error")
    return routed.select(
        "path",
        "filename",
        *(F.when(is_readable, F.col(name)).alias(name) for name in FIELD_DEFAULTS),
        F.when(is_readable, F.col("route")).otherwise("error").alias("route"),
        "error",
        *keep,
    )


def paginate_rows(
    df: DataFrame, n: int, order_by: Sequence[str], offset: int = 0
) -> DataFrame:
    """Return up to ``n`` sorted rows starting at ``offset``, with each row's 0-based overall ``position``."""
    top_rows = df.orderBy(*order_by).limit(offset + n)
    return number_rows(top_rows, order_by, "position", n_rows=offset + n).where(
        F.col("position") >= offset
    )


def lookup_rows(
    df: DataFrame, key: str, values: DataFrame | Sequence[object]
) -> DataFrame:
    """Return rows matching the lookup keys with ``found`` true, plus one row per missing key with ``found`` false."""
    if not isinstance(values, DataFrame):
        df = df.where(F.col(key).isin(list(values)))
        values = create_small_table(df.sparkSession, zip(values), df.select(key).schema)
    lookup_keys = values.select(key).dropna().distinct()
    matched = join_skewed(df, lookup_keys, key, "left_semi").withColumn(
        "found", F.lit(True)
    )
    unmatched = lookup_keys.join(
        matched.select(key).distinct(), key, "left_anti"
    ).withColumn("found", F.lit(False))
    return matched.unionByName(unmatched, allowMissingColumns=True)


def laterality_counts(catalog: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count left-eye and right-eye rows."""
    return catalog.groupBy(*by).agg(*eye_counts())


def eye_counts() -> list[Column]:
    """Return the aggregate expressions ``n_left`` and ``n_right``."""
    return [
        F.count_if(scans.eye() == side).alias(f"n_{side}") for side in ("left", "right")
    ]


def archive_summary(files: DataFrame) -> DataFrame:
    """Count objects, DICOM files, unreadable files, patients, and files per eye, modality and SOP class.

    Returns rows of ``metric, modality, sop_class_uid, n``. The archive is read once and pre-aggregated
    by patient and file type; all metrics are derived from those counts.
    """
    is_dicom = is_dicom_name("filename")
    headers = read_dicom_catalog(files, only=is_dicom).fillna(
        scans.UNKNOWN, ["modality", "sop_class_uid"]
    )
    state = (
        F.when(~is_dicom, "other")
        .when(F.isnotnull("error"), "unreadable")
        .otherwise("readable")
    )
    patient_id = scans.name_part("patient_name", 1).alias("patient_id")
    grouped = headers.groupBy(
        state.alias("state"), "modality", "sop_class_uid", patient_id
    )
    counts = checkpoint(grouped.agg(F.count("*").alias("n"), *eye_counts()))

    is_readable = F.col("state") == "readable"
    n = F.col("n")
    totals = counts.agg(
        total(n).alias("objects"),
        total(F.when(F.col("state") != "other", n)).alias("dicom_files"),
        total(F.when(F.col("state") == "unreadable", n)).alias("unreadable"),
        total("n_left").alias("left_eye"),
        total("n_right").alias("right_eye"),
        F.count_distinct(F.when(is_readable, F.col("patient_id"))).alias("patients"),
    )
    grouping_sets = [["modality"], ["modality", "sop_class_uid"]]
    metric = (
        F.when(F.grouping("sop_class_uid") == 1, "modality")
        .otherwise("sop_class")
        .alias("metric")
    )
    breakdown = (
        counts.where(is_readable)
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(metric, F.sum(n).alias("n"))
    )
    summary = totals.unpivot([], None, "metric", "n").unionByName(
        breakdown, allowMissingColumns=True
    )
    return summary.select("metric", "modality", "sop_class_uid", "n")


def tag_frequencies(files: DataFrame) -> DataFrame:
    """Return the count and share of readable DICOM files containing each top-level tag, per modality."""
    sentinel_tag = -1
    headers = (
        read_tag_numbers(filter_suffix(files))
        .where(F.isnull("error"))
        .fillna(scans.UNKNOWN, "modality")
    )
    tags = headers.select(
        "modality",
        F.explode(F.array_append("tag_numbers", F.lit(sentinel_tag))).alias("tag"),
    )
    counts = tags.groupBy("modality", "tag").agg(F.count("*").alias("n_files"))
    share = F.col("n_files") / F.max("n_files").over(Window.partitionBy("modality"))
    frequencies = counts.withColumn("share", share).where(F.col("tag") != sentinel_tag)
    return frequencies.withColumn("tag", F.lpad(F.hex("tag"), 8, "0"))


def find_name_collisions(files: DataFrame) -> DataFrame:
    """Find DICOM files with duplicate base names and flag whether their content matches the lowest path's.

    Files are compared by SHA-256, so only digests are shuffled. For directory input, files with a
    unique name are never opened.
    """
    files = filter_suffix(files)
    if is_packed(files):
        digests = files.withColumn("digest", F.sha2("content", 256))
    else:
        duplicate_names = files.groupBy("filename").count().where(F.col("count") > 1)
        digests = with_file_digests(filter_allowlist(files, duplicate_names), "sha256")
    digests = materialize(digests.select("path", "filename", "digest"))
    groups = digests.groupBy("filename").agg(
        F.count("*").alias("n_objects"),
        F.min("path").alias("first_path"),
        F.min_by("digest", "path").alias("first_digest"),
    )
    same_as_first = (F.col("digest") == F.col("first_digest")).alias("same_as_first")
    collisions = join_skewed(digests, groups.where(F.col("n_objects") > 1), "filename")
    return collisions.select(
        "path", "filename", "n_objects", "first_path", same_as_first
    )


def latest_catalog_rows(history: DataFrame) -> DataFrame:
    """Deduplicate an append-only catalog, keeping the latest row for each file."""
    rows = history.select("filename", *FIELD_DEFAULTS, "row_id")
    return first_per_key(rows, ["filename"], [descending_key("row_id")]).drop("row_id")


def merge_catalog(table: KeyedTable, files: DataFrame) -> DataFrame:
    """Upsert the headers of ``files`` into a stored catalog and return the catalog with each row's ``action``.

    Readable files are deduplicated by name, keeping the latest upload and breaking ties by lowest path.
    The action is ``inserted``, ``updated``, ``unchanged`` or, for existing rows not in ``files``,
    ``kept``. The merge looks up only the incoming names and writes only inserted and updated rows; the
    rest of the catalog is read lazily when the result is evaluated.
    """
    readable = catalog_files(files, keep=["modified_at"]).where(F.isnull("error"))
    latest = first_per_key(
        readable, ["filename"], [descending_key(F.unix_micros("modified_at")), "path"]
    )
    incoming = materialize(latest.select("filename", *FIELD_DEFAULTS))
    fields = F.struct(*FIELD_DEFAULTS)
    existing = table.read(matching=incoming).select("filename", fields.alias("stored"))
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("stored") == fields, "unchanged")
        .otherwise("updated")
    )
    joined = incoming.join(existing, "filename", "left")
    changes = materialize(
        joined.select("filename", *FIELD_DEFAULTS, action.alias("action"))
    )
    target_only = (
        table.read()
        .join(incoming, "filename", "left_anti")
        .withColumn("action", F.lit("kept"))
    )
    table.upsert(changes.where(F.col("action") != "unchanged"))
    return changes.unionByName(target_only)
