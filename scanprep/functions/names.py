"""Expressions for file names: base names, suffixes, extracted image names and labels escaped as folder names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DICOM_SUFFIX = ".dcm"
# Appended to a scan's full base name to form its image name. Also used for photographs.
IMAGE_SUFFIX = "_middle_slice_rgb"
MAX_NAME_BYTES = 255

_ESCAPES = {"%": "%25", "/": "%2F", "\\": "%5C", ":": "%3A", "\0": "%00"}
_EMPTY_SEGMENT = "%-"
_TRUNCATION_MARKER = "%~"


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def has_suffix(name: Column | str, suffix: str, case_sensitive: bool = False) -> Column:
    """Return whether ``name`` ends with ``suffix``; false for a null name."""
    actual_suffix = F.coalesce(F.substring(name, -len(suffix), len(suffix)), F.lit(""))
    return (
        actual_suffix == suffix
        if case_sensitive
        else actual_suffix.rlike(f"(?i){re.escape(suffix)}")
    )


def is_dicom_name(name: Column | str, case_sensitive: bool = False) -> Column:
    return has_suffix(name, DICOM_SUFFIX, case_sensitive)


def image_name(scan_path: Column | str, image_format: str = "png") -> Column:
    """Return the file name of the image extracted from a scan."""
    return F.concat(base_name(scan_path), F.lit(f"{IMAGE_SUFFIX}.{image_format}"))


def is_writable_name(name: Column) -> Column:
    """Return whether the name is valid on common file systems."""
    return (F.octet_length(name) <= MAX_NAME_BYTES) & ~name.contains("\0")


def is_writable_path(path: Column) -> Column:
    """Return whether a relative path has no directory traversal and all segments are valid on common file systems."""
    return F.forall(
        F.split(path, "/"),
        lambda segment: is_writable_name(segment) & ~segment.isin("", ".", ".."),
    )


def escape_segment(text: Column | str) -> Column:
    """Escape any string as a single, non-hidden, collision-free folder name.

    Unsafe characters are percent-encoded. Names over the length limit are truncated and
    suffixed with a hash of the full value.
    """
    for character, code in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(code))
    text = F.regexp_replace(F.regexp_replace(text, r"^\.", "%2E"), "^_", "%5F")
    truncated = F.concat(
        F.substring(text, 1, 40), F.lit(_TRUNCATION_MARKER), F.sha2(text, 256)
    )
    return (
        F.when(text == "", _EMPTY_SEGMENT)
        .when(is_writable_name(text), text)
        .otherwise(truncated)
    )


def is_truncated(segment: Column) -> Column:
    """Return whether ``escape_segment`` truncated the text, in which case recovering it requires a lookup table."""
    return segment.contains(_TRUNCATION_MARKER)


def unescape_segment(segment: Column) -> Column:
    """Reverse ``escape_segment``. Truncated names are returned unchanged."""
    return F.when(segment == _EMPTY_SEGMENT, "").otherwise(percent_decode(segment))


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs. Malformed input is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
