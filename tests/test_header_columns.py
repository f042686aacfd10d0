"""Tests for parsing header elements into typed columns. All values, including malformed ones, are synthetic."""

import struct
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scanprep.formats.dicom_tags import TAGS
from scanprep.functions.header_values import parse_header_value
from scanprep.plans.catalog import tabulate_headers
from scanprep.queries import archive
from scanprep.sources.tables import read_table, create_small_table
from tests.support import brute_force as brute
from tests.support.builders import EXPLICIT, IMPLICIT, make_dicom
from tests.support.checks import assert_same_rows, collect_rows, write_folder

VALID_VALUES = {
    "DA": {"20240229": date(2024, 2, 29), "1931.12.01": date(1931, 12, 1)},
    "TM": {"07": 25_200, "0730": 27_000, "07:30:05": 27_005, "235960.25": 86_400.25},
    "DT": {
        "2023": datetime(2023, 1, 1),
        "20230405060708.09+0200": datetime(2023, 4, 5, 6, 7, 8, 90_000),
    },
    "AS": {"067Y": 67, "018M": 1.5, "002W": 14 / 365.25, "000D": 0},
    "IS": {" +12 ": 12, "-007": -7},
    "DS": {"1.5e-2": 0.015, ".5": 0.5, "3.": 3},
    "LO": {" as it\\is": " as it\\is"},
}
MALFORMED_VALUES = {
    "DA": ["20230229", "2023", "00000101", "20230101\n"],
    "TM": ["24", "0760", "7"],
    "DT": ["202313", "20230230", "2023-04-05"],
    "AS": ["67Y", "067"],
    "IS": ["1.5", "1\\2", "9" * 30],
    "DS": ["NaN", "1,5", "1d"],
}


@pytest.mark.parametrize("vr", VALID_VALUES)
def test_parses_valid_values_and_returns_null_otherwise(spark, vr):
    expected = VALID_VALUES[vr] | dict.fromkeys(
        [*MALFORMED_VALUES.get(vr, ()), "", None]
    )
    df = create_small_table(spark, [(text,) for text in expected], "text string")
    assert_same_rows(
        df.select("text", parse_header_value(F.col("text"), vr)), expected.items()
    )


def test_implicit_and_explicit_columns_match_and_errors_are_recorded(spark, tmp_path):
    valid = {
        TAGS["StudyDate"]: ("DA", "20230405"),
        TAGS["PixelSpacing"]: ("DS", "0.5\\2"),
        0x00220035: ("FL", struct.pack("<f", 3.9)),
    }
    malformed = {
        TAGS["StudyDate"]: ("DA", "20230230"),
        TAGS["PixelSpacing"]: ("DS", "0.5\\wide"),
    }
    files = {
        f"{n}.dcm": make_dicom(syntax=syntax, extra=valid)
        for n, syntax in enumerate((EXPLICIT, IMPLICIT))
    }
    files |= {
        "2.dcm": make_dicom(extra=malformed),
        "3.dcm": make_dicom(extra={TAGS["PixelSpacing"]: ("DS", "")}),
        "4.dcm": b"",
    }
    types_dir = write_folder(
        tmp_path / "types", {"part.csv": b'tag,vr\n"(0022,0035)",FL\n'}
    )
    keywords = ["StudyDate", "PixelSpacing", "00220035"]
    output_dir = f"{tmp_path}/out"
    headers_df = tabulate_headers(
        spark,
        write_folder(tmp_path / "archive", files),
        output_dir,
        keywords,
        types_dir,
    )
    assert [dtype for _, dtype in headers_df.dtypes[1:4]] == [
        "date",
        "array<double>",
        "double",
    ]
    assert [row[1:] for row in collect_rows(headers_df.orderBy("path"))] == [
        *[(date(2023, 4, 5), [0.5, 2.0], 3.9, [], None)] * 2,
        (
            None,
            [0.5, None],
            None,
            [("StudyDate", "20230230"), ("PixelSpacing", "0.5\\wide")],
            None,
        ),
        (None, None, None, [], None),
        (None, None, None, [], "no DICOM preamble and meta group"),
    ]
    schema = (
        "keyword string, n_good int, n_garbled int, n_missing int, first_garbled string"
    )
    coverage = [
        ("StudyDate", 2, 1, 1, "2.dcm"),
        ("PixelSpacing", 2, 1, 1, "2.dcm"),
        ("00220035", 2, 0, 2, None),
    ]
    assert_same_rows(
        read_table(spark, f"{output_dir}/header_coverage", schema), coverage
    )


def test_query_matches_brute_force(spark, study):
    def build_expected_row(path, scan):
        study_date, image_type, frames = (
            scan.text(TAGS[name])
            for name in ("StudyDate", "ImageType", "NumberOfFrames")
        )
        try:
            study_date = (
                date(int(study_date[:4]), int(study_date[4:6]), int(study_date[6:]))
                if len(study_date or "") == 8
                else None
            )
        except ValueError:
            study_date = None
        height = scan.number(TAGS["Rows"]) if scan.elements.get(TAGS["Rows"]) else None
        image_type = image_type.split("\\") if image_type else None
        frames = int(frames) if frames else None
        return path, study_date, image_type, frames, height, scan.name or None

    actual_df = archive.header_table(spark, study)
    actual_df = actual_df.select(
        "path", "StudyDate", "ImageType", "NumberOfFrames", "Rows", "PatientName"
    )
    assert_same_rows(
        actual_df,
        [
            build_expected_row(path, scan)
            for path, scan in brute.scans(study).items()
            if scan.readable
        ],
    )
