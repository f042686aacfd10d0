"""Read column A of the first sheet of an Office Open XML workbook."""

from __future__ import annotations

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree

from scanprep.formats import CorruptFileError

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)


def read_first_column(stream: BinaryIO) -> list[tuple[int, str]]:
    """Return the non-empty cells of column A as (1-based row number, text). Raises ``CorruptFileError`` on failure."""
    try:
        with zipfile.ZipFile(stream) as workbook:
            sheet_path, strings_path = _find_parts(workbook)
            shared_strings = (
                [
                    _parse_rich_text(item)
                    for item in _iter_elements(workbook, strings_path, "si")
                ]
                if strings_path
                else []
            )
            return list(_iter_cells(workbook, sheet_path, shared_strings))
    except _CORRUPT_FILE_ERRORS as error:
        raise CorruptFileError(f"not a whole workbook: {error}") from error


def _find_parts(workbook: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet in tab order and the shared strings table, if any."""
    paths_by_id, paths_by_type = {}, {}
    for rel in _iter_elements(workbook, "xl/_rels/workbook.xml.rels", "Relationship"):
        part_path = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        paths_by_id[rel.attrib["Id"]] = paths_by_type[
            posixpath.basename(rel.attrib["Type"])
        ] = part_path
    sheets = _iter_elements(workbook, "xl/workbook.xml", "sheet")
    rel_ids = [
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return paths_by_id[rel_ids[0]], paths_by_type.get("sharedStrings")


def _iter_cells(
    workbook: zipfile.ZipFile, sheet_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, str]]:
    row_number = 0
    for row in _iter_elements(workbook, sheet_path, "row"):
        row_number = int(row.get("r", row_number + 1))
        cell = row.find("{*}c")
        if cell is None or cell.get("r", "A").rstrip("0123456789") != "A":
            continue
        inline_string = cell.find("{*}is")
        raw_value = cell.findtext("{*}v")
        if inline_string is not None:
            text = _parse_rich_text(inline_string)
        else:
            text = (
                shared_strings[int(raw_value)]
                if raw_value and cell.get("t") == "s"
                else raw_value
            )
        if text:
            yield row_number, text


def _parse_rich_text(item: ElementTree.Element) -> str:
    text = "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _iter_elements(
    workbook: zipfile.ZipFile, part_path: str, tag_name: str
) -> Iterator[ElementTree.Element]:
    with workbook.open(part_path) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag_name:
                yield element
                element.clear()
