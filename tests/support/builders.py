"""Builders for small DICOM, PNG and workbook test files. All patients and values are synthetic."""

import io
import struct
import zipfile
import zlib
from xml.sax.saxutils import escape

import numpy as np

IMPLICIT = "1.2.840.10008.1.2"
EXPLICIT = "1.2.840.10008.1.2.1"
JPEG_2000 = "1.2.840.10008.1.2.4.90"
OCT_SOP = "1.2.840.10008.5.1.4.1.1.77.1.5.4"
PHOTO_SOP = "1.2.840.10008.5.1.4.1.1.77.1.5.1"
UNDEFINED_LENGTH = 0xFFFFFFFF


def encode_element(tag, representation, value, implicit=False, length=None):
    if isinstance(value, int):
        value = struct.pack("<H", value)
    elif isinstance(value, str):
        value = value.encode("latin-1")
    value += (b"\0" if representation in ("UI", "OB") else b" ") * (len(value) % 2)
    length = len(value) if length is None else length
    tag_bytes = struct.pack("<HH", tag >> 16, tag & 0xFFFF)
    if implicit:
        return tag_bytes + struct.pack("<I", length) + value
    length_bytes = struct.pack(
        "<2xI" if representation in ("OB", "OW", "SQ", "UN", "UT") else "<H", length
    )
    return tag_bytes + representation.encode() + length_bytes + value


def encode_sequence(tag, item, implicit=False, defined=False, representation="SQ"):
    if defined:
        return encode_element(
            tag,
            representation,
            encode_element(0xFFFEE000, "", item, implicit=True),
            implicit,
        )
    delimited_item = encode_element(
        0xFFFEE000,
        "",
        item + encode_element(0xFFFEE00D, "", b"", True),
        True,
        UNDEFINED_LENGTH,
    )
    return encode_element(
        tag,
        representation,
        delimited_item + encode_element(0xFFFEE0DD, "", b"", True),
        implicit,
        UNDEFINED_LENGTH,
    )


def make_volume(frames=3, height=2, width=3, samples=1, dtype="u1", seed=0):
    limits = np.iinfo(dtype)
    return np.random.default_rng(seed).integers(
        limits.min, limits.max, (frames, height, width, samples), dtype
    )


def make_dicom(
    pixels=None,
    modality="OPT",
    sop=OCT_SOP,
    name="P1^D1",
    laterality="L",
    syntax=EXPLICIT,
    extra=None,
):
    """Build a DICOM file, omitting tags whose value is None. ``extra`` maps tags to (VR, value) or encoded bytes."""
    implicit = syntax == IMPLICIT
    fields = {
        0x00080016: ("UI", sop),
        0x00080060: ("CS", modality),
        0x00100010: ("PN", name),
        0x00200060: ("CS", laterality),
    }
    if pixels is not None:
        frames, height, width, samples = pixels.shape
        fields |= {
            0x00280002: ("US", samples),
            0x00280004: ("CS", "MONOCHROME2" if samples == 1 else "RGB"),
            0x00280008: ("IS", str(frames) if frames > 1 else None),
            0x00280010: ("US", height),
            0x00280011: ("US", width),
            0x00280100: ("US", 8 * pixels.itemsize),
            0x00280103: ("US", int(pixels.dtype.kind == "i")),
            0x7FE00010: ("OB", pixels.tobytes()),
        }
        if syntax == JPEG_2000:
            fields[0x7FE00010] = encode_element(
                0x7FE00010, "OB", pixels.tobytes(), length=UNDEFINED_LENGTH
            )
    body = b"".join(
        field if isinstance(field, bytes) else encode_element(tag, *field, implicit)
        for tag, field in sorted((fields | (extra or {})).items())
        if isinstance(field, bytes) or field[1] is not None
    )
    meta = encode_element(0x00020010, "UI", syntax)
    return (
        bytes(128)
        + b"DICM"
        + encode_element(0x00020000, "UL", struct.pack("<I", len(meta)))
        + meta
        + body
    )


def paeth(left, up, upper_left):
    return min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )


def png_filter_predictor(filter_type, left, up, upper_left):
    return (
        paeth(left, up, upper_left)
        if filter_type == 4
        else (0, left, up, (left + up) // 2)[filter_type]
    )


def png(pixels, filters=(0,)):
    """Encode a height x width x channels array as PNG, cycling through the given scanline filters."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.reshape(height, -1), ((1, 0), (channels, 0))).tolist()
    raw = bytearray()
    for y in range(height):
        filter_type = filters[y % len(filters)]
        prev_line = padded[y]
        line = padded[y + 1]
        raw.append(filter_type)
        for x in range(channels, len(line)):
            raw.append(
                (
                    line[x]
                    - png_filter_predictor(
                        filter_type,
                        line[x - channels],
                        prev_line[x],
                        prev_line[x - channels],
                    )
                )
                % 256
            )
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    compressed = zlib.compress(raw)
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"a\0b"),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks
    )


def record(patient, label, unit="eyes"):
    return f"1,{patient},['local', '71 |{label} (disorder)|'],{unit}"


def workbook(records=(), rows_xml="", shared_xml=""):
    """Build an XLSX workbook whose first worksheet, stored as sheet2.xml, has a header row followed by ``records``."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_sheet_xml(texts, extra_rows_xml=""):
        row_template = (
            '<row r="{0}"><c r="A{0}" t="inlineStr"><is><t>{1}</t></is></c></row>'
        )
        rows = "".join(
            row_template.format(row_number, escape(text))
            for row_number, text in enumerate(texts, 1)
        )
        return f"<worksheet {main_xmlns}><sheetData>{rows}{extra_rows_xml}</sheetData></worksheet>"

    sheets_xml = '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            ["notes", record("P0", "On the wrong tab")]
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(
            ["record,patient,diagnosis,unit", *records], rows_xml
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
