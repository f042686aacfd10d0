"""Infer value representations (VRs) for implicit VR DICOM files from explicit VR files in the same archive.

An implicit VR file stores an element's tag and bytes but not its type, and the bytes are ambiguous: ``41 00`` is
both the number 65 and the letter A. Elements are therefore stored as raw bytes first. The VRs declared by explicit
VR files are counted per tag and joined to the untyped elements, which are then decoded.
The archive is read only once, and VRs are never guessed from the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.formats.dicom import DicomFile, decode_numbers, decode_text_values
from scanprep.operators.joins import join_skewed
from scanprep.session import materialize
from scanprep.sources.files import map_files
from scanprep.storage import READ_AHEAD_BYTES
from scanprep.tasks import flat_map_rows

_VALUES_SCHEMA = "texts array<string>, numbers array<double>"


def read_nested_elements(files: DataFrame) -> DataFrame:
    """Return one row per header element, including nested ones, or a single ``error`` row for an unreadable file.

    Rows are keyed by ``path`` and ``location``. A location consists of tags and item indexes, as in
    ``00081250/0/00080060``; for duplicates, the last occurrence is kept. Elements with an explicit ``vr`` have
    ``texts`` and ``numbers``, while the others have ``raw_value`` and its ``encoding``. In implicit VR files,
    anything structured like a sequence is expanded here, and ``decode_elements`` drops its children if it turns
    out not to be one.
    """

    def read_elements(stream: BinaryIO) -> Iterator[tuple]:
        dicom = DicomFile(stream)
        for location, (vr, raw) in dicom.nested_elements().items():
            values = decode_text_values(raw, vr, dicom.encoding), decode_numbers(
                raw, vr
            )
            yield location, vr and vr.decode("latin-1"), *values, (
                None if vr else raw
            ), dicom.encoding

    schema = (
        f"place string, vr string, {_VALUES_SCHEMA}, raw_value binary, encoding string"
    )
    elements = map_files(files, read_elements, schema, max_read_bytes=READ_AHEAD_BYTES)
    location_cols = [
        F.col("place").alias("location"),
        F.substring("place", -8, 8).alias("tag"),
    ]
    return elements.select(
        "path",
        *location_cols,
        "vr",
        "texts",
        "numbers",
        "raw_value",
        "encoding",
        "error",
    )


def tag_types(elements: DataFrame) -> DataFrame:
    """Return the most frequent explicit ``vr`` for each ``tag``, breaking ties alphabetically.

    ``n_rows`` counts the elements that declare that VR, and ``n_dissenting`` those that declare a different one.
    """
    vr_counts = (
        elements.dropna(subset=["vr"]).groupBy("tag", "vr").agg(F.count("*").alias("n"))
    )
    most_common_vr = F.min_by("vr", F.struct(-F.col("n"), "vr")).alias("vr")
    return vr_counts.groupBy("tag").agg(
        most_common_vr,
        F.max("n").alias("n_rows"),
        (F.sum("n") - F.max("n")).alias("n_dissenting"),
    )


def normalize_dictionary(entries: DataFrame) -> DataFrame:
    """Normalize a data dictionary to ``tag``, ``vr`` and ``keyword``, accepting the DICOM standard's notation.

    ``(0028,0a02)`` becomes ``00280A02``, and a repeating group such as ``(60xx,0010)`` expands to all sixteen
    groups. An ambiguous VR, such as ``US or SS``, becomes null. Entries without a valid tag are dropped, and
    ``keyword`` is null if the table has none.
    """
    digits = F.upper(F.regexp_replace("tag", r"[(), ]", ""))
    repeating_tags = F.array(
        *(F.overlay(digits, F.lit(f"{group:02X}"), 3) for group in range(0, 32, 2))
    )
    tag = F.explode(
        F.when(F.substring(digits, 3, 2) == "XX", repeating_tags).otherwise(
            F.array(digits)
        )
    ).alias("tag")
    vr = F.when(F.trim("vr").rlike("^[A-Z]{2}$"), F.trim("vr")).alias("vr")
    # Keywords in the published standard contain zero-width spaces.
    keyword = (
        F.regexp_replace("keyword", r"\W", "")
        if "keyword" in entries.columns
        else F.lit("")
    )
    normalized = entries.select(tag, vr, F.nullif(keyword, F.lit("")).alias("keyword"))
    return normalized.where(F.col("tag").rlike("^[0-9A-F]{8}$"))


def with_keywords(elements: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up ``keyword`` in a normalized dictionary for elements identified only by their tag.

    If a tag has several keywords, the first in sort order is used.
    """
    keyword_lookup = materialize(
        dictionary.groupBy("tag").agg(F.min("keyword").alias("_keyword")).dropna()
    )
    keyword = F.coalesce(F.nullif("keyword", "tag"), "_keyword", "tag")
    return (
        join_skewed(elements, keyword_lookup, "tag", "left")
        .withColumn("keyword", keyword)
        .select(elements.columns)
    )


def with_inferred_types(
    elements: DataFrame, types: DataFrame | None = None
) -> DataFrame:
    """Return the untyped elements with ``vr`` looked up by tag in ``types`` (default: ``tag_types(elements)``)."""
    types = materialize(tag_types(elements)) if types is None else types
    untyped = elements.where(F.isnull("vr")).drop("vr")
    return join_skewed(untyped, types.select("tag", "vr"), "tag", "left")


def decode_elements(elements: DataFrame, types: DataFrame) -> DataFrame:
    """Decode the output of ``read_nested_elements`` to ``path``, ``location``, ``vr``, ``texts`` and ``numbers``.

    For elements of implicit VR files, the VR is looked up by tag in ``types``. If there is no match, the VR and
    both arrays are null, and any nested elements are dropped.
    """
    elements = elements.where(F.isnull("error"))
    ancestor_tags = F.regexp_extract_all("location", F.lit("(.{8})/[0-9]+/"))
    untyped = with_inferred_types(elements, types).withColumn(
        "enclosing", ancestor_tags
    )
    ancestor_paths = elements.where(
        F.isnull("vr") & F.col("location").contains("/")
    ).select(ancestor_tags.alias("enclosing"))
    ancestors = ancestor_paths.distinct().withColumn("tag", F.explode("enclosing"))
    non_sequence_paths = (
        ancestors.join(types.where(F.col("vr") == "SQ"), "tag", "left_anti")
        .select("enclosing")
        .distinct()
    )

    def decode_values(raw: bytes, vr: bytes | None, encoding: str) -> Iterator[tuple]:
        yield decode_text_values(raw, vr, encoding), decode_numbers(raw, vr)

    reachable = join_skewed(
        untyped, materialize(non_sequence_paths), "enclosing", "left_anti"
    )
    reachable = reachable.select("path", "location", "vr", "raw_value", "encoding")
    input_cols = ["raw_value", F.col("vr").cast("binary"), "encoding"]
    inferred = flat_map_rows(
        reachable,
        decode_values,
        input_cols,
        _VALUES_SCHEMA,
        drop=["raw_value", "encoding"],
    )
    return elements.dropna(subset=["vr"]).select(inferred.columns).union(inferred)
