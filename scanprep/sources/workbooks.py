"""Read diagnosis workbooks into a DataFrame of raw records."""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from scanprep.formats import xlsx
from scanprep.sources.files import map_files

HEADER_ROW = 1


def read_label_sheets(files: DataFrame) -> DataFrame:
    """Read workbooks in parallel, returning one row of ``path``, ``sheet_row`` and ``raw`` per record.

    Records are the non-empty cells in column A of the first sheet, excluding the header. A workbook
    that cannot be opened produces a single row with the reason in ``error``.
    """

    def read_sheet(stream: BinaryIO) -> Iterator[tuple]:
        return (
            (row, text)
            for row, text in xlsx.read_first_column(stream)
            if row > HEADER_ROW
        )

    pruned_files = files.drop("filename", "modified_at")
    return map_files(pruned_files, read_sheet, "sheet_row int, raw string").select(
        "path", "sheet_row", "raw", "error"
    )
