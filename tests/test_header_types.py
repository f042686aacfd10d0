"""Tests for typed headers and for inferring implicit VRs from explicit VR files. All headers are synthetic."""

import contextlib
import io
import struct
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scanprep.formats import CorruptFileError
from scanprep.formats.dicom import DicomFile
from scanprep.plans.catalog import export_headers, export_typed_headers
from scanprep.queries.archive import typed_dicom_headers
from scanprep.sources.dicom import read_dicom_tags
from scanprep.sources.files import open_files
from scanprep.sources.tables import read_latest_version, read_table
from tests.support import brute_force as brute
from tests.support import builders as b
from tests.support.checks import assert_same_rows, collect_rows, write_folder

NUMBER_FORMATS = {"US": "H", "SS": "h", "UL": "I", "SL": "i", "FL": "f", "FD": "d"}
TEXT_TYPES = "AE AS CS DA DS DT IS LO LT PN SH ST TM UC UI UR UT".split()
# Elements with no keyword in the library, as tag: (VR, stored value, expected texts, expected numbers).
UNLISTED_ELEMENTS = {
    0x00280106: ("US", struct.pack("<H", 65), None, [65]),
    0x00209057: ("UL", struct.pack("<2I", 0x41414141, 7), None, [0x41414141, 7]),
    0x00220035: ("FL", struct.pack("<f", 3.5), None, [3.5]),
    0x00189219: ("SS", b"", None, []),
    0x00186020: ("SL", struct.pack("<ih", -9, 1), None, [-9, None]),
    0x00200032: (
        "DS",
        "1.5\\\\ -2e1\\1_0\\nan",
        ["1.5", "", " -2e1", "1_0", "nan"],
        [1.5, None, -20, None, None],
    ),
    0x00102160: ("SH", "süd\\west", ["süd", "west"], None),
    0x001021B0: ("LT", "a\\b", ["a\\b"], None),
    0x00081080: ("LO", "  ", [], None),
    0x00282000: ("OB", b"AB", None, None),
}


def header(implicit, extra):
    syntax = b.IMPLICIT if implicit else b.EXPLICIT
    return b.make_dicom(
        modality=None, sop=None, name=None, laterality=None, syntax=syntax, extra=extra
    )


def parse_elements(data, offset, end, implicit, prefix, is_sequence, elements):
    """Recursively parse ``data`` into ``elements`` and return the offset where parsing stopped."""
    n_items = 0
    while offset < end:
        group, number = struct.unpack_from("<HH", data, offset)
        tag, vr = f"{group:04X}{number:04X}", None
        if group != 0xFFFE and (group == 2 or not implicit):
            vr = data[offset + 4 : offset + 6].decode()
        fmt = (
            "<4xI"
            if vr is None
            else "<8xI" if vr in ("OB", "OW", "SQ", "UN", "UT") else "<6xH"
        )
        (length,), offset = struct.unpack_from(
            fmt, data, offset
        ), offset + struct.calcsize(fmt)
        if tag in ("FFFEE00D", "FFFEE0DD") or prefix + tag == "7FE00010":
            break
        location = prefix + (str(n_items) if group == 0xFFFE else tag)
        n_items = n_items + 1
        if group not in (2, 0xFFFE):
            elements[location] = vr, data[offset : offset + length]
        nested_elements = elements if group == 0xFFFE or is_sequence(tag, vr) else {}
        if length == b.UNDEFINED_LENGTH or nested_elements is elements:
            nested_end = parse_elements(
                data,
                offset,
                min(offset + length, end),
                implicit,
                f"{location}/",
                is_sequence,
                nested_elements,
            )
        offset = nested_end if length == b.UNDEFINED_LENGTH else offset + length
    return offset


def brute_force(study):
    contents = brute.read_files_table(study, "archive_objects")
    scans = {key: scan for key, scan in brute.scans(study).items() if scan.readable}
    vr_counts, rows = defaultdict(Counter), []

    def resolve_vr(tag, explicit_vr):
        return explicit_vr or min(
            vr_counts[tag], key=lambda vr: (-vr_counts[tag][vr], vr), default=None
        )

    for implicit, key in sorted(
        (scan.text(0x00020010) == b.IMPLICIT, key) for key, scan in scans.items()
    ):
        elements = {}
        encoding = "utf-8" if scans[key].text(0x00080005) == "ISO_IR 192" else "latin-1"
        parse_elements(
            contents[key],
            132,
            len(contents[key]),
            implicit,
            "",
            lambda *args: resolve_vr(*args) == "SQ",
            elements,
        )
        for location, (explicit_vr, raw) in elements.items():
            vr_counts[location[-8:]].update([explicit_vr] * (not implicit))
            vr, texts, numbers = resolve_vr(location[-8:], explicit_vr), None, None
            if vr in TEXT_TYPES:
                text = raw.decode(encoding).rstrip(" \0")
                texts = (
                    ([text] if vr in ("LT", "ST", "UT", "UR") else text.split("\\"))
                    if text
                    else []
                )
                numbers = list(map(float, texts)) if vr in ("IS", "DS") else None
            elif vr in NUMBER_FORMATS:
                numbers = [
                    float(value)
                    for (value,) in struct.iter_unpack(f"<{NUMBER_FORMATS[vr]}", raw)
                ]
            rows.append((key, location, vr, texts, numbers))
    return rows


@pytest.fixture
def twins(tmp_path):
    """Write one header as explicit and implicit VR, plus a corrupt file. The implicit file has one extra element."""
    elements = {tag: (vr, value) for tag, (vr, value, *_) in UNLISTED_ELEMENTS.items()}
    files = {
        "e.dcm": header(False, elements),
        "i.dcm": header(True, elements | {0x00280107: ("US", 66)}),
        "cut.dcm": b"x",
    }
    return write_folder(tmp_path / "twins", files)


def test_query_matches_brute_force(spark, study):
    assert_same_rows(typed_dicom_headers(spark, study), brute_force(study))


def test_implicit_and_explicit_typed_values_match(spark, twins, tmp_path, no_broadcast):
    elements = [
        (f"{tag:08X}", vr, *values)
        for tag, (vr, _, *values) in UNLISTED_ELEMENTS.items()
    ]
    expected = [(path, *element) for element in elements for path in ("e.dcm", "i.dcm")]
    unknown_vr_row = ("i.dcm", "00280107", None, None, None)
    assert_same_rows(
        export_typed_headers(spark, twins, f"{tmp_path}/out"),
        [*expected, unknown_vr_row],
    )
    assert collect_rows(
        read_table(spark, f"{tmp_path}/out/unknown_tags", "tag string, n_rows int")
    ) == [("00280107", 1)]
    assert collect_rows(
        read_table(spark, f"{tmp_path}/out/unreadable", "path string")
    ) == [("cut.dcm",)]

    implicit_archive = write_folder(
        tmp_path / "later", {"only implicit.dcm": header(True, {0x00280106: ("US", 7)})}
    )
    typed_df = export_typed_headers(
        spark,
        implicit_archive,
        f"{tmp_path}/later out",
        types=f"{tmp_path}/out/tag_types",
    )
    assert collect_rows(typed_df.select("vr", "numbers")) == [("US", [7.0])]


def test_implicit_and_explicit_text_values_match_and_unknown_vr_yields_null(
    spark, twins, tmp_path
):
    expected = {
        "00280106": "65",
        "00209057": "1094795585\\7",
        "00220035": "3.5",
        "00102160": "süd\\west",
    }
    expected |= {"00282000": None, "00189219": ""}
    exported = defaultdict(dict)
    for path, tag, value in collect_rows(
        export_headers(spark, twins, f"{tmp_path}/out").select("path", "tag", "value")
    ):
        exported[path][tag] = value
    files = open_files(spark, twins)
    default_tags_df = read_dicom_tags(files)
    selected_tags_df = read_dicom_tags(files, [*expected, "00280107"])
    for values in (
        exported,
        *(
            dict(collect_rows(df.select("path", "tags")))
            for df in (default_tags_df, selected_tags_df)
        ),
    ):
        assert expected.items() <= dict(values["e.dcm"]).items()
        assert (expected | {"00280107": None}).items() <= dict(values["i.dcm"]).items()


def test_infers_most_frequent_vr_and_expands_only_sequences(spark, tmp_path):
    def make_nested_sequence(implicit, defined):
        inner = b.encode_sequence(
            0x00091002,
            b.encode_element(0x00280010, "US", 5, implicit),
            implicit,
            not defined,
        )
        return b.encode_sequence(
            0x00091001,
            inner + b.encode_element(0x7FE00010, "OB", b"12", implicit),
            implicit,
            defined,
        )

    item_bytes = b.encode_element(
        0xFFFEE000, "", b.encode_element(0x00280010, "US", 9, True), True
    )
    implicit_elements = {
        0x00091001: make_nested_sequence(True, True),
        0x00091003: ("OB", item_bytes),
        0x00091004: ("SQ", item_bytes),
    }
    duplicates = b.encode_element(0x00091006, "US", 1, True) + b.encode_element(
        0x00091006, "US", 65535, True
    )
    files = {
        "1.dcm": header(
            False,
            {
                0x00091001: make_nested_sequence(False, False),
                0x00091005: ("US", 1),
                0x00091006: ("US", 1),
            },
        ),
        "2.dcm": header(
            False,
            {
                0x00091003: ("OB", item_bytes),
                0x00091005: ("US", 1),
                0x00091006: ("SS", 1),
            },
        ),
        "3.dcm": header(False, {0x00091005: ("SS", 1)}),
        "i.dcm": header(
            True,
            implicit_elements | {0x00091005: ("US", 65535), 0x00091006: duplicates},
        ),
    }
    typed_df = export_typed_headers(
        spark, write_folder(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert sorted(
        collect_rows(
            typed_df.where("path = 'i.dcm'").select("location", "vr", "numbers")
        )
    ) == [
        ("00091001", "SQ", None),
        ("00091001/0/00091002", "SQ", None),
        ("00091001/0/00091002/0/00280010", "US", [5]),
        ("00091001/0/7FE00010", "OB", None),
        ("00091003", "OB", None),
        ("00091004", None, None),
        ("00091005", "US", [65535]),
        ("00091006", "SS", [-1]),
    ]
    assert ("00091005", "US", 2, 1) in collect_rows(
        read_latest_version(spark, f"{tmp_path}/out/tag_types")
    )


def test_parses_deeply_nested_sequences():
    content = b.encode_element(0x00280010, "US", 5)
    for _ in range(2000):
        content = b.encode_sequence(0x00081250, content, defined=True)
    elements = DicomFile(
        io.BytesIO(header(False, {0x00081250: content}))
    ).nested_elements()
    assert elements["00081250/0/" * 2000 + "00280010"] == (b"US", b"\5\0")


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.booleans(),
    st.booleans(),
    st.lists(st.tuples(st.integers(1, 80), st.integers(0, 255)), max_size=3),
)
def test_corrupt_sequence_raises_only_corrupt_file_error(implicit, defined, edits):
    inner = b.encode_sequence(
        0x00400555, b.encode_element(0x00080060, "CS", "OT", implicit), implicit
    )
    data = bytearray(
        header(
            implicit,
            {0x00081250: b.encode_sequence(0x00081250, inner * 2, implicit, defined)},
        )
    )
    for position, value in edits:
        data[-position] = value
    with contextlib.suppress(CorruptFileError):
        DicomFile(io.BytesIO(data)).nested_elements()


def test_header_pixel_values_use_per_file_signedness(spark, tmp_path):
    def make_scan(dtype, syntax, vr):
        return b.make_dicom(
            b.make_volume(dtype=dtype),
            syntax=syntax,
            extra={0x00280106: (vr, struct.pack("<h", -5))},
        )

    files = {f"explicit{n}.dcm": make_scan("u2", b.EXPLICIT, "US") for n in range(2)}
    files |= {
        "signed.dcm": make_scan("i2", b.IMPLICIT, "SS"),
        "unsigned.dcm": make_scan("u2", b.IMPLICIT, "US"),
    }
    headers_df = export_headers(
        spark, write_folder(tmp_path / "scans", files), f"{tmp_path}/out"
    )
    expected = [(path, "-5" if path == "signed.dcm" else "65531") for path in files]
    assert_same_rows(
        headers_df.where("tag = '00280106'").select("path", "value"), expected
    )


def test_private_element_vrs_are_inferred_per_creator(spark, tmp_path):
    def make_private_header(implicit, creator, vr, block=0x10):
        return header(
            implicit,
            {0x00090000 | block: ("LO", creator), 0x00090001 | block << 8: (vr, b"AB")},
        )

    files = {
        "a.dcm": make_private_header(False, "ACME", "US"),
        "moved.dcm": make_private_header(True, "ACME", "US", block=0x11),
    }
    files |= {
        f"b{n}.dcm": make_private_header(n == 0, "BOLT1", "SH") for n in range(3)
    } | {"c.dcm": make_private_header(True, "COG", "SS")}
    scans = open_files(spark, write_folder(tmp_path, files))
    expected = {
        "a.dcm": "16961",
        "moved.dcm": "16961",
        "b0.dcm": "AB",
        "b1.dcm": "AB",
        "b2.dcm": "AB",
        "c.dcm": None,
    }
    for keywords in (None, ["00091001", "00091101"]):
        rows = read_dicom_tags(scans, keywords).collect()
        assert {
            row.path: row.tags.get("00091001") or row.tags.get("00091101")
            for row in rows
        } == expected


def test_data_dictionary_csv_provides_vrs_and_keywords(spark, tmp_path):
    entries = [
        '"(60xx,0010)",US,Overlay\N{ZERO WIDTH SPACE}Rows',
        '"(0028,0106)",US or SS,SmallestImagePixelValue',
    ]
    entries += ['"(0010,21b0)",LT,', "00100020,LO,Renamed", "see note,US,Nothing"]
    elements = {
        0x60020010: ("US", 7),
        0x00280106: ("US", 8),
        0x001021B0: ("LT", "ab"),
        0x00100020: ("LO", "P1"),
    }
    dictionary = "\n".join(["tag,vr,keyword", *entries]).encode()
    write_folder(
        tmp_path, {"scans/i.dcm": header(True, elements), "dictionary.csv": dictionary}
    )
    headers_df = export_headers(
        spark, f"{tmp_path}/scans", f"{tmp_path}/out", f"{tmp_path}/dictionary.csv"
    )
    expected = [
        ("OverlayRows", "7"),
        ("SmallestImagePixelValue", None),
        ("001021B0", "ab"),
        ("PatientID", "P1"),
    ]
    assert_same_rows(headers_df.select("keyword", "value"), expected)
