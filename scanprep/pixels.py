"""NumPy steps on one picture, shared by the readers, writers and operators that run them in tasks."""

from __future__ import annotations

import hashlib

import numpy as np


def normalize_to_uint8(values: np.ndarray) -> np.ndarray:
    """Map the smallest value to 0 and the largest to 255, truncating. Constant input gives zeros."""
    low = float(values.min())
    high = float(values.max())
    if low == high:
        return np.zeros(values.shape, np.uint8)
    return ((values.astype(np.float64) - low) / (high - low) * 255).astype(np.uint8)


def as_rgb(data: bytes, height: int, width: int) -> np.ndarray:
    """View row-major grey or RGB bytes as a height x width x 3 array."""
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, -1)
    return pixels if pixels.shape[2] == 3 else pixels.repeat(3, axis=2)


def to_image_columns(rgb: np.ndarray) -> tuple[int, int, bytes]:
    """The ``height``, ``width`` and ``rgb`` values of a picture."""
    if rgb.ndim != 3 or rgb.shape[2] != 3 or rgb.dtype != np.uint8:
        raise TypeError(
            f"A picture must be height x width x 3 of uint8, not {rgb.shape} of {rgb.dtype}."
        )
    return rgb.shape[0], rgb.shape[1], rgb.tobytes()


def md5_hex(content: bytes) -> str:
    return hashlib.md5(content, usedforsecurity=False).hexdigest()
