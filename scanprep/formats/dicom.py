"""Read headers and frames of little-endian DICOM Part 10 files. Compressed frames need pydicom 3 and its codecs."""

from __future__ import annotations

import contextlib
import io
import re
import struct
from collections import deque
from collections.abc import Container, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from scanprep.formats import CorruptFileError
from scanprep.formats.dicom_tags import PIXEL_VALUE_TAGS, REPRESENTATIONS, TAGS

try:
    from pydicom.pixels import pixel_array as decompress
except ImportError:
    decompress = None

IMPLICIT_SYNTAX = "1.2.840.10008.1.2"
EXPLICIT_SYNTAX = "1.2.840.10008.1.2.1"
META_GROUP = 0x0002
KNOWN_TAGS = frozenset(
    tag
    for tag, representation in REPRESENTATIONS.items()
    if representation not in (b"OB", b"SQ")
)

_TRUNCATED_MESSAGE = "the file is cut short"
_TRANSFER_SYNTAX = TAGS["TransferSyntaxUID"]
_PIXEL_DATA = 0x7FE00010
_ITEM_GROUP = 0xFFFE
_DELIMITERS = (0xFFFEE00D, 0xFFFEE0DD)
_UNDEFINED_LENGTH = 0xFFFFFFFF
# Value representations (VRs) with a four-byte length field.
_LONG_LENGTH_VRS = frozenset(b"OB OD OF OL OV OW SQ SV UC UN UR UT UV".split())
# Text VRs, the subset in which a backslash is not a value delimiter, and binary numeric VRs.
_TEXT_VRS = frozenset(b"AE AS CS DA DS DT IS LO LT PN SH ST TM UC UI UR UT".split())
_SINGLE_VALUE_TEXT_VRS = frozenset(b"LT ST UR UT".split())
_NUMERIC_VR_DTYPES = dict(
    zip(
        b"AT FD FL SL SS SV UL US UV".split(),
        "<u2 <f8 <f4 <i4 <i2 <i8 <u4 <u2 <u8".split(),
    )
)
# AT values are tags rather than quantities, and a double cannot represent every 64-bit integer.
_NON_DOUBLE_VRS = frozenset(b"AT SV UV".split())
_ITEM_START = b"\xfe\xff\x00\xe0"
_DECIMAL = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def decode_text(raw: bytes, representation: bytes | None, encoding: str) -> str | None:
    """Decode a text or binary numeric value to an unpadded string. Return None for other or unknown VRs."""
    if representation in _NUMERIC_VR_DTYPES:
        return "\\".join(map(str, _decode_binary_numbers(raw, representation)))
    is_text = representation in _TEXT_VRS or not (representation or raw)
    return raw.rstrip(b" \0").decode(encoding, "replace") if is_text else None


def decode_text_values(
    raw: bytes, representation: bytes | None, encoding: str
) -> list[str] | None:
    """Decode a text element into a list of its values. Return None for non-text VRs."""
    if representation not in _TEXT_VRS:
        return None
    text = decode_text(raw, representation, encoding)
    return (
        []
        if not text
        else [text] if representation in _SINGLE_VALUE_TEXT_VRS else text.split("\\")
    )


def decode_numbers(
    raw: bytes, representation: bytes | None
) -> list[float | None] | None:
    """Decode a numeric element to floats, with None for each malformed or truncated value.

    Return None for non-numeric VRs and those in ``_NON_DOUBLE_VRS``.
    """
    if representation in (b"DS", b"IS"):
        return [
            float(text) if _DECIMAL.fullmatch(text) else None
            for text in decode_text_values(raw, representation, "latin-1")
        ]
    if representation not in _NUMERIC_VR_DTYPES or representation in _NON_DOUBLE_VRS:
        return None
    numbers = _decode_binary_numbers(raw, representation)
    return [*map(float, numbers), *[None] * (numbers.nbytes < len(raw))]


def _decode_binary_numbers(raw: bytes, representation: bytes) -> np.ndarray:
    dtype = np.dtype(_NUMERIC_VR_DTYPES[representation])
    return np.frombuffer(raw, dtype, len(raw) // dtype.itemsize)


class Shape(NamedTuple):
    """Image dimensions declared in the header; None where missing or malformed."""

    frames: int | None
    height: int | None
    width: int | None
    samples: int | None


class DicomFile:
    """Reader that parses the top-level elements of an open DICOM file, stopping at the pixel data.

    ``tags`` lists every tag found. Values are loaded for the ``wanted`` tags, or for all if ``wanted`` is None.
    Decoding compressed pixels requires ``use_codecs``. Raises ``CorruptFileError`` for an invalid or truncated header.
    """

    def __init__(
        self,
        stream: BinaryIO,
        wanted: Container[int] | None = KNOWN_TAGS,
        use_codecs: bool = False,
    ):
        if use_codecs and decompress is None:
            raise ImportError("Codecs for compressed pixels need pydicom.")
        self._stream = stream
        self._use_codecs = use_codecs
        self._stated_types: dict[int, bytes | None] = {}
        self._size = stream.seek(0, io.SEEK_END)
        self._values: dict[int, bytes] = {}
        self._pixel_start = self._pixel_bytes = 0
        self.tags: list[int] = []
        self._read_header(wanted)
        character_set = self._values.get(TAGS["SpecificCharacterSet"], b"").rstrip(
            b" \0"
        )
        self.encoding = "utf-8" if character_set == b"ISO_IR 192" else "latin-1"
        self.has_pixels = self.tags[-1] == _PIXEL_DATA
        self.shape = Shape(
            self._count("NumberOfFrames", 1),
            self._count("Rows"),
            self._count("Columns"),
            self._count("SamplesPerPixel"),
        )
        self._compressed = self.get("TransferSyntaxUID") not in (
            IMPLICIT_SYNTAX,
            EXPLICIT_SYNTAX,
        )
        self._dtype = self._pixel_type()

    @property
    def decodable(self) -> bool:
        """Whether the pixel data is 8- or 16-bit and is complete or, if compressed, readable by a codec."""
        return self._dtype is not None

    def value(self, tag: int) -> str | None:
        """Decode an element with ``decode_text``. Return None if missing, a sequence, binary or of unknown VR."""
        raw = self._values.get(tag)
        return (
            None if raw is None else decode_text(raw, self._type_of(tag), self.encoding)
        )

    def elements(self) -> Iterator[tuple[int, str | None, bytes | None, str | None]]:
        """Yield (tag, VR if known, raw bytes unless a sequence, ``value``) for each element before the pixel data."""
        for tag in self._stated_types:
            resolved_vr = self._type_of(tag)
            raw = None if resolved_vr == b"SQ" else self._values.get(tag)
            yield tag, resolved_vr and resolved_vr.decode("latin-1"), raw, self.value(
                tag
            )

    def nested_elements(self) -> dict[str, tuple[bytes | None, bytes]]:
        """Return (declared VR, raw bytes) for elements at any depth, keyed by a path of tags and item indices.

        The file meta group is excluded. Elements whose declared VR is neither text nor numeric get empty bytes.
        """
        elements_by_path = {}
        queue = deque([("", 132, self._size)])
        while queue:
            prefix, *bounds = queue.popleft()
            for tag, representation, start, end in self._whole_elements(
                *bounds, None if prefix else _PIXEL_DATA
            ):
                if tag >> 16 == META_GROUP:
                    continue
                self._stream.seek(start)
                has_values = (
                    not representation
                    or representation in _TEXT_VRS
                    or representation in _NUMERIC_VR_DTYPES
                )
                path, raw = f"{prefix}{tag:08X}", self._stream.read(
                    end - start if has_values else 0
                )
                elements_by_path[path] = representation, raw
                if representation == b"SQ" or (
                    not representation and raw.startswith(_ITEM_START)
                ):
                    items = enumerate(self._whole_elements(start, end))
                    queue.extend(
                        (f"{path}/{index}/", *item[2:]) for index, item in items
                    )
        return elements_by_path

    def get(self, keyword: str) -> str | None:
        return self.value(TAGS[keyword])

    def frame(self, index: int) -> np.ndarray:
        """Return one frame's stored pixel values as a flat array, without reading the other frames."""
        if self._compressed:
            return self._decompress(index)
        length = (
            self.shape.height
            * self.shape.width
            * self.shape.samples
            * self._dtype.itemsize
        )
        self._stream.seek(self._pixel_start + index * length)
        return np.frombuffer(self._take(length), self._dtype)

    def _type_of(self, tag: int) -> bytes | None:
        """Resolve a VR from the DICOM dictionary, then the file. Failing both, infer it from the tag or item marker."""
        declared_vr = self._stated_types[tag]
        resolved_vr = (
            declared_vr
            if declared_vr == b"SQ"
            else REPRESENTATIONS.get(tag, declared_vr)
        )
        if resolved_vr:
            return resolved_vr
        if tag & 0xFFFF == 0:
            return b"UL"
        if (
            tag in PIXEL_VALUE_TAGS
            and (signed := self._count("PixelRepresentation")) is not None
        ):
            return b"SS" if signed else b"US"
        return b"SQ" if self._values.get(tag, b"").startswith(_ITEM_START) else None

    def _whole_elements(
        self, position: int, stop: int, stop_tag: int | None = None
    ) -> list[tuple]:
        """Return (tag, VR, value start, value end) for each complete element between ``position`` and ``stop``."""
        stream = self._stream
        implicit = self.get("TransferSyntaxUID") == IMPLICIT_SYNTAX
        elements = []
        with contextlib.suppress(CorruptFileError):
            while stream.seek(position) < stop:
                tag, representation, length = self._element_head(implicit)
                start = stream.tell()
                position = end = start + length
                if length == _UNDEFINED_LENGTH and tag != stop_tag:
                    self._skip_sequence(implicit or representation == b"UN")
                    position, end = stream.tell(), stream.tell() - 8
                if tag == stop_tag or position > stop:
                    break
                if tag not in _DELIMITERS:
                    elements.append((tag, representation, start, end))
        return elements

    def _read_header(self, wanted: Container[int] | None) -> None:
        stream = self._stream
        stream.seek(0)
        if stream.read(134)[128:] != b"DICM\x02\x00":
            raise CorruptFileError("no DICOM preamble and meta group")
        position, implicit = stream.seek(132), False
        while position < self._size:
            tag, representation, length = self._element_head(implicit)
            self.tags.append(tag)
            start = stream.tell()
            if tag == _PIXEL_DATA:
                self._pixel_start = start
                self._pixel_bytes = (
                    0
                    if length == _UNDEFINED_LENGTH
                    else min(length, self._size - start)
                )
                return
            position = start + length
            self._stated_types[tag] = (
                b"SQ" if length == _UNDEFINED_LENGTH else representation
            )
            if length == _UNDEFINED_LENGTH:
                self._skip_sequence(implicit or representation == b"UN")
                position = stream.tell()
            elif position > self._size:
                raise CorruptFileError(_TRUNCATED_MESSAGE)
            elif wanted is None or tag in wanted:
                value = self._values[tag] = stream.read(length)
                if tag == _TRANSFER_SYNTAX:
                    implicit = value.rstrip(b" \0") == IMPLICIT_SYNTAX.encode()
            else:
                stream.seek(position)

    def _element_head(self, implicit: bool) -> tuple[int, bytes | None, int]:
        header = self._stream.read(8)
        if len(header) < 8:
            raise CorruptFileError(_TRUNCATED_MESSAGE)
        group, element, representation, length = struct.unpack("<HH2sH", header)
        if group == _ITEM_GROUP or (implicit and group != META_GROUP):
            representation = None
            length = int.from_bytes(header[4:], "little")
        elif representation in _LONG_LENGTH_VRS:
            length = int.from_bytes(self._take(4), "little")
        return group << 16 | element, representation, length

    def _skip_sequence(self, implicit: bool) -> None:
        """Skip an undefined-length sequence. The content of an unknown (UN) element always uses implicit VR."""
        implicit_stack = [implicit]
        while implicit_stack:
            tag, representation, length = self._element_head(implicit_stack[-1])
            if tag in _DELIMITERS:
                implicit_stack.pop()
            elif length == _UNDEFINED_LENGTH:
                implicit_stack.append(implicit_stack[-1] or representation == b"UN")
            else:
                self._stream.seek(min(self._stream.tell() + length, self._size))

    def _take(self, length: int) -> bytes:
        data = self._stream.read(length)
        if len(data) < length:
            raise CorruptFileError(_TRUNCATED_MESSAGE)
        return data

    def _count(self, keyword: str, default: int | None = None) -> int | None:
        tag = TAGS[keyword]
        raw = self._values.get(tag, b"")
        if REPRESENTATIONS[tag] == b"US":
            return int.from_bytes(raw[:2], "little") if raw else default
        if not raw.strip(b" \0"):
            return default
        try:
            number = int(raw.rstrip(b"\0"))
        except ValueError:
            return None
        return number if 0 <= number < 2**31 else None

    def _pixel_type(self) -> np.dtype | None:
        bits = self._count("BitsAllocated")
        if not (self.has_pixels and bits in (8, 16) and all(self.shape)):
            return None
        frames, height, width, samples = self.shape
        if self._compressed:
            with contextlib.suppress(CorruptFileError):
                return self._decompress(frames - 1).dtype
        elif frames * height * width * samples * bits // 8 <= self._pixel_bytes:
            return np.dtype(
                f"<{'i' if self._count('PixelRepresentation') == 1 else 'u'}{bits // 8}"
            )
        return None

    def _decompress(self, index: int) -> np.ndarray:
        if not self._use_codecs:
            raise CorruptFileError("the pixels are compressed")
        self._stream.seek(0)
        try:
            return decompress(self._stream, index=index, raw=True).ravel()
        except (
            AttributeError,
            EOFError,
            RuntimeError,
            ValueError,
            struct.error,
        ) as error:
            raise CorruptFileError(f"no codec reads the pixels: {error}") from error
