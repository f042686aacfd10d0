"""Tests for the single-file format readers. Corrupt files are synthetic."""

import contextlib
import io

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from scanprep.formats import CorruptFileError, dicom, pictures, png, xlsx
from scanprep.formats.dicom import DicomFile
from scanprep.pixels import normalize_to_uint8
from tests.support import builders as b

small_images = arrays(
    "u1", st.tuples(st.integers(1, 6), st.integers(1, 6), st.integers(1, 4))
)
byte_edits = st.lists(
    st.tuples(st.integers(0, 10_000), st.integers(0, 255)), min_size=1, max_size=4
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def parse_dicom(data, **options):
    return DicomFile(io.BytesIO(data), **options)


def apply_byte_edits(data, edits):
    data = bytearray(data)
    for position, value in edits:
        data[position % len(data)] = value
    return bytes(data)


def test_parses_dicom_from_raw_bytes():
    scan = parse_dicom(
        bytes(128)
        + b"DICM"
        + b"\x02\x00\x10\x00UI\x12\x001.2.840.10008.1.2\x00"
        + b"\x08\x00\x60\x00\x02\x00\x00\x00OP"
        + b"\x28\x00\x02\x00\x02\x00\x00\x00\x01\x00"
        + b"\x28\x00\x10\x00\x02\x00\x00\x00\x01\x00"
        + b"\x28\x00\x11\x00\x02\x00\x00\x00\x03\x00"
        + b"\x28\x00\x00\x01\x02\x00\x00\x00\x08\x00"
        + b"\xe0\x7f\x10\x00\x04\x00\x00\x00\x07\x08\x09\x00"
    )
    assert (scan.get("Modality"), scan.get("Columns"), scan.get("Laterality")) == (
        "OP",
        "3",
        None,
    )
    assert scan.frame(0).tolist() == [7, 8, 9]


@pytest.mark.parametrize("defined", [False, True])
@pytest.mark.parametrize("implicit", [False, True])
def test_ignores_elements_nested_in_sequences(implicit, defined):
    children = b.encode_element(0x00080060, "CS", "OT", implicit) + b.encode_element(
        0x7FE00010, "OB", b"12", implicit
    )
    nested = b.encode_sequence(
        0x00081250,
        b.encode_sequence(0x00400555, children, implicit) + children,
        implicit,
        defined,
    )
    scan = parse_dicom(
        b.make_dicom(
            syntax=b.IMPLICIT if implicit else b.EXPLICIT, extra={0x00081250: nested}
        )
    )
    assert (scan.get("Modality"), scan.get("Laterality"), scan.has_pixels) == (
        "OPT",
        "L",
        False,
    )


def test_un_sequence_in_explicit_file_is_parsed_as_implicit_vr():
    private = b.encode_sequence(
        0x00091001,
        b.encode_element(0x00080060, "CS", "OT", implicit=True),
        representation="UN",
    )
    assert (
        parse_dicom(b.make_dicom(extra={0x00091001: private})).get("PatientName")
        == "P1^D1"
    )


def test_header_parsing_skips_large_elements_and_pixel_data():
    class CountingStream(io.BytesIO):
        consumed = 0

        def read(self, size):
            self.consumed += size
            return super().read(size)

    stream = CountingStream(
        b.make_dicom(
            b.make_volume(9, 100, 100), extra={0x00091001: ("OB", bytes(50_000))}
        )
    )
    scan = DicomFile(stream)
    assert scan.decodable and stream.consumed < 1_000
    assert len(scan.frame(4)) == 10_000 and stream.consumed < 11_000


@pytest.mark.parametrize(
    "frames, decodable",
    [("", True), (" 2", True), ("0", False), ("-1", False), ("x", False)],
)
def test_validates_number_of_frames(frames, decodable):
    assert (
        parse_dicom(
            b.make_dicom(b.make_volume(2), extra={0x00280008: ("IS", frames)})
        ).decodable
        == decodable
    )


def test_compressed_pixels_are_decoded_only_when_codecs_are_enabled(monkeypatch):
    def raise_codec_error(*_, **__):
        raise RuntimeError("made-up codec failure")

    pixels = b.make_volume()
    content = b.make_dicom(pixels, syntax=b.JPEG_2000)
    monkeypatch.setattr(dicom, "decompress", None)
    with pytest.raises(ImportError):
        parse_dicom(content, use_codecs=True)
    monkeypatch.setattr(dicom, "decompress", raise_codec_error)
    assert (
        parse_dicom(content).has_pixels
        and not parse_dicom(content, use_codecs=True).decodable
    )
    monkeypatch.setattr(dicom, "decompress", lambda stream, index, raw: pixels[index])
    assert (
        not parse_dicom(content).decodable
        and parse_dicom(content, use_codecs=True).decodable
    )
    assert (
        parse_dicom(content, use_codecs=True).frame(1).tolist()
        == pixels[1].ravel().tolist()
    )


def test_implicit_and_explicit_elements_match_unless_vr_is_unknown():
    def read_elements(implicit):
        extra = {
            0x00081030: ("LO", ""),
            0x00081110: b.encode_sequence(
                0x00081110,
                b.encode_element(0x00080060, "CS", "OT", implicit),
                implicit,
                defined=True,
            ),
            0x00081250: ("SQ", b""),
            0x00102160: ("SH", "unlisted"),
            0x00100040: b.encode_element(0x00100040, "CS", "F", implicit)
            + b.encode_element(0x00100040, "CS", "O", implicit),
            0x00220030: ("FL", np.float32([23.5, 0.1]).tobytes()),
            0x00282000: ("OB", b"\1\2"),
        }
        scan = parse_dicom(
            b.make_dicom(syntax=b.IMPLICIT if implicit else b.EXPLICIT, extra=extra),
            wanted=None,
        )
        return [element[2:] for element in scan.elements() if element[0] in extra]

    expected = [
        (b"", ""),
        (None, None),
        (None, None),
        (b"O ", "O"),
        (b"unlisted", "unlisted"),
    ]
    expected += [(np.float32([23.5, 0.1]).tobytes(), "23.5\\0.1"), (b"\1\2", None)]
    assert read_elements(implicit=False) == expected
    assert read_elements(implicit=True) == [
        (raw, None if raw == b"unlisted" else value) for raw, value in expected
    ]


def test_truncated_files_are_not_decodable():
    dicom_bytes = b.make_dicom(b.make_volume())
    png_bytes = b.png(b.make_volume(1)[0])
    for length in range(len(dicom_bytes)):
        with contextlib.suppress(CorruptFileError):
            assert not parse_dicom(dicom_bytes[:length]).decodable
    for length in range(len(png_bytes)):
        with pytest.raises(CorruptFileError):
            png.decode(png_bytes[:length])


@deterministic_settings
@given(byte_edits)
def test_corrupt_input_raises_only_corrupt_file_error(edits):
    with contextlib.suppress(CorruptFileError):
        scan = parse_dicom(apply_byte_edits(b.make_dicom(b.make_volume()), edits))
        assert not scan.decodable or len(scan.frame(scan.shape.frames - 1))
    with contextlib.suppress(CorruptFileError):
        png.decode(apply_byte_edits(b.png(b.make_volume(1)[0]), edits))
    with contextlib.suppress(CorruptFileError):
        xlsx.read_first_column(io.BytesIO(apply_byte_edits(b.workbook(["a"]), edits)))


@deterministic_settings
@given(small_images, st.lists(st.integers(0, 4), min_size=1))
def test_png_filters_and_round_trip(pixels, filters):
    rgb = png.decode(b.png(pixels, filters))
    assert (
        rgb == pixels[:, :, : 3 if pixels.shape[2] >= 3 else 1]
    ).all() and rgb.shape[2] == 3
    assert (png.decode(png.encode(rgb)) == rgb).all()


def test_png_round_trips_through_spark_image_source(spark, tmp_path):
    rgb = b.make_volume(1, 4, 5, 3)[0]
    (tmp_path / "a.png").write_bytes(png.encode(rgb))
    image = spark.read.format("image").load(str(tmp_path)).first().image
    assert (image.height, image.width, bytes(image.data)) == (
        4,
        5,
        rgb[:, :, ::-1].tobytes(),
    )


def test_choose_format_picks_default_and_rejects_unsupported_format():
    assert pictures.choose_format(None) == ("png" if pictures.Image is None else "jpg")
    with pytest.raises(ValueError, match="gif"):
        pictures.choose_format("gif")


def test_jpeg_round_trip():
    pytest.importorskip("PIL")
    rgb = np.full((8, 8, 3), 100, "u1")
    np.testing.assert_allclose(
        pictures.decode(pictures.encode(rgb, "jpg")), rgb, atol=2
    )


def test_reads_first_column_of_workbook():
    shared_strings = '<si><t>plain</t></si><si><r><t>ri</t></r><r><t xml:space="preserve">ch </t></r><rPh><t>x</t></rPh></si>'
    rows = (
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3" t="s"><v>0</v></c></row>'
        '<row r="4"><c r="AA4" t="s"><v>0</v></c></row>'
        '<row r="5"><c r="A5"/></row>'
        "<row><c><v>4.50</v></c></row>"
        '<row r="9"><c r="A9" t="inlineStr"><is><t>a_x000D_b</t></is></c></row>'
    )
    cells = xlsx.read_first_column(
        io.BytesIO(b.workbook(rows_xml=rows, shared_xml=shared_strings))
    )
    assert cells[1:] == [(3, "rich "), (6, "4.50"), (9, "a\rb")]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0, 1, 2], [0, 127, 255]),
        ([10, 20, 50], [0, 63, 255]),
        ([7, 7], [0, 0]),
        ([-32768, 0, 32767], [0, 127, 255]),
    ],
)
def test_normalize_to_uint8(values, expected):
    assert normalize_to_uint8(np.int16(values)).tolist() == expected
