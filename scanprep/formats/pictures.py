"""Encode and decode images. Basic PNG is always supported; JPEG and other PNG variants require Pillow."""

from __future__ import annotations

import io

import numpy as np

from scanprep.formats import CorruptFileError, png

try:
    from PIL import Image
except ImportError:
    Image = None


def get_available_formats() -> tuple[str, ...]:
    """Return the file extensions that this environment can read and write, with the preferred one first."""
    return ("png",) if Image is None else ("jpg", "jpeg", "png")


def choose_format(requested: str | None) -> str:
    """Validate the requested format, or default to JPEG if available and PNG otherwise."""
    if requested is not None and requested not in get_available_formats():
        raise ValueError(
            f"Cannot write {requested!r} images, only {get_available_formats()}; JPEG needs Pillow."
        )
    return requested or get_available_formats()[0]


def encode(rgb: np.ndarray, image_format: str) -> bytes:
    if image_format == "png":
        return png.encode(rgb)
    buffer = io.BytesIO()
    Image.fromarray(rgb).save(buffer, "JPEG")
    return buffer.getvalue()


def decode(data: bytes) -> np.ndarray:
    """Decode to a height x width x 3 uint8 array, using Pillow if installed. Raises ``CorruptFileError`` on failure."""
    if Image is None:
        return png.decode(data)
    if data.startswith(png.SIGNATURE):
        # Validate the chunks first, since Pillow accepts files truncated after the pixel data.
        png.read_compressed_scanlines(data)
    try:
        with Image.open(io.BytesIO(data)) as image:
            return np.array(image.convert("RGB"))
    except (OSError, SyntaxError, ValueError, Image.DecompressionBombError) as error:
        raise CorruptFileError(
            f"not a whole picture: {type(error).__name__}"
        ) from error
