"""Detect CSV layouts from header lines and group a table's files by layout.

A long-lived table accumulates part files from different tools. Their column sets and order differ, some start
with an unnamed index column, and spreadsheet programs use their own separators and line endings.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession

from scanprep.sources.csv_ranges import open_text
from scanprep.tasks import flat_map_rows

SEPARATORS = ",;\t"
MAX_LAYOUTS = 64
MAX_HEADER_BYTES = 1024 * 1024
HEADERS_PER_TASK = 64


class CsvLayout(NamedTuple):
    """A CSV file's header, separator and line ending. Files with the same layout can be read in one scan."""

    headings: tuple[str, ...]
    separator: str
    has_windows_line_ends: bool


def read_layout(part: str) -> CsvLayout | None:
    """Return the file's layout, or None if it is empty.

    The separator is the first of ``SEPARATORS`` that appears unquoted in the header, defaulting to a comma.
    """
    with open_text(part) as stream:
        line = stream.readline(MAX_HEADER_BYTES)
    if len(line) == MAX_HEADER_BYTES:
        raise ValueError(f"The first line of {part} is too long for a header.")
    if not (header := line.decode("utf-8-sig")):
        return None
    unquoted = re.sub('"[^"]*"', "", header)
    separator = next(
        (candidate for candidate in SEPARATORS if candidate in unquoted), ","
    )
    return CsvLayout(
        tuple(next(csv.reader([header], delimiter=separator))),
        separator,
        header.endswith("\r\n"),
    )


def group_by_layout(
    spark: SparkSession, sizes: Mapping[str, int]
) -> dict[CsvLayout, dict[str, int]]:
    """Group file ``sizes`` by layout, preserving order and skipping empty files.

    Each layout adds a scan to the query plan, so exceeding ``MAX_LAYOUTS`` raises ``ValueError``. Headerless files
    can trigger this.
    """
    groups = defaultdict(dict)
    for (part, size), layout in zip(
        sizes.items(), _read_layouts(spark, list(sizes)), strict=True
    ):
        if layout is not None:
            groups[layout][part] = size
        if len(groups) > MAX_LAYOUTS:
            raise ValueError(
                f"With {part} there are over {MAX_LAYOUTS} different headers. Does every file have one?"
            )
    return dict(groups)


def _read_layouts(spark: SparkSession, parts: Sequence[str]) -> list[CsvLayout | None]:
    """Read each file's layout. Opening a file costs a storage request, so longer lists are read on executors."""
    if len(parts) <= HEADERS_PER_TASK:
        return list(map(read_layout, parts))
    n_tasks = min(
        len(parts) // HEADERS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    files = spark.createDataFrame(pa.table({"part": parts})).repartition(n_tasks)
    schema = "headings array<string>, separator string, has_windows_line_ends boolean"
    rows = flat_map_rows(
        files, lambda part: filter(None, [read_layout(part)]), ["part"], schema
    ).collect()
    layouts = {
        row.part: CsvLayout(
            tuple(row.headings), row.separator, row.has_windows_line_ends
        )
        for row in rows
    }
    return list(map(layouts.get, parts))
