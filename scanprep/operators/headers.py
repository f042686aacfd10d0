"""Extract DICOM header elements into typed columns, for selecting cohorts by date, age or resolution."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.formats.dicom_tags import ELEMENTS
from scanprep.functions.header_values import parse_header_value
from scanprep.sources.dicom import read_dicom_tags

# Known elements for which the DICOM standard allows multiple values.
LIST_KEYWORDS = (
    "SpecificCharacterSet",
    "ImageType",
    "OperatorsName",
    "SoftwareVersions",
    "PatientOrientation",
    "PixelSpacing",
    "WindowCenter",
    "WindowWidth",
)


def extract_header_columns(
    files: DataFrame,
    keywords: Sequence[str],
    types: DataFrame | None = None,
    list_keywords: Collection[str] = LIST_KEYWORDS,
) -> DataFrame:
    """Return one row per file with ``path``, a typed column per keyword, ``garbled`` and ``error``.

    Values are parsed with ``parse_header_value``, and ``list_keywords`` become arrays. Missing and empty elements
    are null. Malformed values, such as 30 February or two numbers in place of one, are also null, but their raw
    text is kept in the ``garbled`` map.

    A tag given as eight hex digits takes its ``vr`` from the standard or from ``types``, and otherwise stays a
    string, so the schema never depends on the files. With known keywords this is a single pass without a shuffle,
    in batch or streaming mode.
    """
    if not keywords or len({keyword.lower() for keyword in keywords}) < len(keywords):
        raise ValueError("Name at least one keyword, and none twice.")
    headers = read_dicom_tags(files, keywords, types)
    vrs = _resolve_vrs(keywords, types)
    value_cols, malformed_entries = [], []
    for keyword in keywords:
        text = F.nullif(F.try_element_at("tags", F.lit(keyword)), F.lit(""))
        value, is_malformed = (
            _parse_multi_value if keyword in list_keywords else _parse_single_value
        )(text, vrs[keyword])
        value_cols.append(value.alias(keyword))
        malformed_entries += [F.lit(keyword), F.when(is_malformed, text)]
    malformed_values = F.map_filter(
        F.create_map(*malformed_entries), lambda _, text: text.isNotNull()
    )
    return headers.select(
        "path", *value_cols, malformed_values.alias("garbled"), "error"
    )


def column_coverage(df: DataFrame) -> DataFrame:
    """Count the readable files with a valid, malformed or missing value for each ``keyword``.

    ``df`` is the stored output of ``extract_header_columns``. ``first_garbled`` is the lowest path with a
    malformed value, as an example to inspect.
    """
    keywords = df.drop("path", "garbled", "error").columns
    null_flags = [
        F.struct(F.lit(name).alias("keyword"), F.isnull(df[name]).alias("is_null"))
        for name in keywords
    ]
    is_malformed = F.map_contains_key("garbled", F.col("keyword"))
    is_null = F.col("is_null")
    return (
        df.where(F.isnull("error"))
        .select("path", "garbled", F.inline(F.array(*null_flags)))
        .groupBy("keyword")
        .agg(
            F.count_if(~is_null & ~is_malformed).alias("n_good"),
            F.count_if(is_malformed).alias("n_garbled"),
            F.count_if(is_null & ~is_malformed).alias("n_missing"),
            F.min(F.when(is_malformed, F.col("path"))).alias("first_garbled"),
        )
    )


def _resolve_vrs(
    keywords: Sequence[str], types: DataFrame | None
) -> dict[str, str | None]:
    """Look up each keyword's value representation (VR). Collects at most one row per keyword from ``types``."""
    is_requested = F.col("tag").isin([keyword.upper() for keyword in keywords])
    known_vrs = (
        {}
        if types is None
        else dict(types.where(is_requested).groupBy("tag").agg(F.min("vr")).collect())
    )
    known_vrs |= {
        name: vr
        for keyword, (tag, vr) in ELEMENTS.items()
        for name in (keyword.upper(), f"{tag:08X}")
    }
    return {keyword: known_vrs.get(keyword.upper()) for keyword in keywords}


def _parse_single_value(text: Column, vr: str | None) -> tuple[Column, Column]:
    value = parse_header_value(text, vr)
    return value, (F.trim(text) != "") & value.isNull()


def _parse_multi_value(text: Column, vr: str | None) -> tuple[Column, Column]:
    parts = F.split(text, r"\\")
    return F.transform(parts, lambda part: parse_header_value(part, vr)), F.exists(
        parts, lambda part: _parse_single_value(part, vr)[1]
    )
