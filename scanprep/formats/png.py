"""Codec for non-interlaced 8-bit PNG files: greyscale or RGB, with or without alpha."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from scanprep.formats import CorruptFileError

SIGNATURE = b"\x89PNG\r\n\x1a\n"

_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 4: 2, 6: 4}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)


def encode(rgb: np.ndarray) -> bytes:
    """Encode a height x width x 3 uint8 array as PNG."""
    height, width, _ = rgb.shape
    scanlines = np.full((height, 1 + 3 * width), _NONE, np.uint8)
    scanlines[:, 1:] = rgb.reshape(height, -1)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines, 3), b"IEND")
    return SIGNATURE + b"".join(
        struct.pack(f">I{len(c)}sI", len(c) - 4, c, zlib.crc32(c)) for c in chunks
    )


def is_supported(data: bytes) -> bool:
    """Return whether the header describes a PNG variant that ``decode`` supports."""
    if len(data) < 29 or not data.startswith(SIGNATURE + b"\0\0\0\rIHDR"):
        return False
    bit_depth, colour_type, _, _, interlaced = data[24:29]
    return bit_depth == 8 and colour_type in _CHANNELS_BY_COLOUR_TYPE and not interlaced


def decode(data: bytes) -> np.ndarray:
    """Decode to a height x width x 3 uint8 array. Greyscale is replicated across channels and alpha is dropped."""
    if not is_supported(data):
        raise CorruptFileError("not a plain 8-bit PNG file")
    width, height = struct.unpack_from(">II", data, 16)
    channels = _CHANNELS_BY_COLOUR_TYPE[data[25]]
    expected_length = height * (1 + width * channels)
    try:
        raw = zlib.decompressobj().decompress(
            read_compressed_scanlines(data), expected_length + 1
        )
    except (zlib.error, OverflowError) as error:
        raise CorruptFileError(f"the pixels do not inflate: {error}") from error
    if len(raw) != expected_length or not width * height:
        raise CorruptFileError("the pixels do not fit the declared size")
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    pixels = _unfilter(
        scanlines[:, 0], scanlines[:, 1:].reshape(height, width, channels).copy()
    )
    return pixels[:, :, :3] if channels >= 3 else pixels[:, :, :1].repeat(3, axis=2)


def read_compressed_scanlines(data: bytes) -> bytes:
    """Return the concatenated IDAT data. Raises ``CorruptFileError`` if any chunk is truncated or fails its CRC."""
    idat_parts, start = [], len(SIGNATURE)
    while True:
        end = start + 8 + int.from_bytes(data[start : start + 4], "big")
        if end + 4 > len(data):
            raise CorruptFileError("the file is cut short")
        chunk = data[start + 4 : end]
        if zlib.crc32(chunk) != int.from_bytes(data[end : end + 4], "big"):
            raise CorruptFileError("a checksum is wrong")
        if chunk.startswith(b"IEND"):
            return b"".join(idat_parts)
        if chunk.startswith(b"IDAT"):
            idat_parts.append(chunk[4:])
        start = end + 4


def _unfilter(filters: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    if filters.max() > _PAETH:
        raise CorruptFileError(f"unknown line filter {filters.max()}")
    if filters.max() >= _AVERAGE:
        return _unfilter_by_diagonals(filters, pixels)
    for y in np.flatnonzero(filters):
        if filters[y] == _SUB:
            np.cumsum(pixels[y], axis=0, dtype=np.uint8, out=pixels[y])
        elif y:
            pixels[y] += pixels[y - 1]
    return pixels


def _unfilter_by_diagonals(filters: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Unfilter each anti-diagonal in one vectorized step, as a pixel depends only on those to its left and above."""
    height, width, channels = pixels.shape
    planes = np.zeros((channels, height + 1, width + 1), np.int16)
    planes[:, 1:, 1:] = pixels.transpose(2, 0, 1)
    flat = planes.reshape(channels, -1)
    for diagonal in range(height + width - 1):
        row_start = max(0, diagonal - width + 1)
        row_stop = min(height, diagonal + 1)
        start, stop = (
            diagonal + row_start * width,
            diagonal + (row_stop - 1) * width + 1,
        )
        up_left, up, left, current = (
            flat[:, start + offset : stop + offset : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        current[:] = (
            current
            + filters[row_start:row_stop].choose(
                [np.int16(0), left, up, (left + up) >> 1, paeth]
            )
        ) & 255
    return np.ascontiguousarray(planes[:, 1:, 1:].transpose(1, 2, 0), np.uint8)
