"""The CRC-32 of any substring, from the running CRCs of one scan. For use inside tasks.

A CRC register is linear over GF(2): after the bytes ``AB`` it holds the register of ``B`` plus that of ``A``
shifted by the length of ``B``. Adding that shifted prefix once more cancels it and leaves ``B`` alone.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# The polynomial of CRC-32 as in zlib, lowest power in the highest bit.
POLYNOMIAL = 0xEDB88320
LANE_BYTES = 128


class RunningCrcs:
    """The register after every byte of ``data``. Short lanes of it are scanned side by side and then chained."""

    def __init__(self, data: np.ndarray):
        n_lanes = len(data) // LANE_BYTES + 1
        lanes = np.pad(data, (0, n_lanes * LANE_BYTES - len(data))).reshape(
            n_lanes, LANE_BYTES
        )
        self._within_lane = np.zeros((LANE_BYTES + 1, n_lanes), np.uint32)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            self._within_lane[step + 1] = _shift_one_byte(
                self._within_lane[step] ^ column
            )
        self._before_lane = np.append(np.uint32(0), self._within_lane[-1, :-1])
        for reach in 1 << np.arange((n_lanes - 1).bit_length()):
            earlier = self._before_lane[:-reach]
            self._before_lane[reach:] ^= shift(
                earlier, np.full(len(earlier), reach * LANE_BYTES)
            )

    def before(self, positions: np.ndarray) -> np.ndarray:
        """The register of the prefix that ends just before each position."""
        lanes, steps = np.divmod(positions, LANE_BYTES)
        return shift(self._before_lane[lanes], steps) ^ self._within_lane[steps, lanes]


def crc_between(
    before_start: np.ndarray, before_end: np.ndarray, n_bytes: np.ndarray
) -> np.ndarray:
    """The CRC-32 of the ``n_bytes`` between two prefixes. The standard starts from all ones and inverts its result."""
    return ~(before_end ^ shift(~before_start, n_bytes))


def shift(registers: np.ndarray, n_bytes: np.ndarray, place: int = 0) -> np.ndarray:
    """Each register as it is after its number of zero bytes, which is applied digit by digit in base 256."""
    tables = _shift_tables(place)
    rows = (n_bytes & 255) << 8
    shifted = np.zeros(len(registers), np.uint32)
    for table, byte in zip(
        tables, registers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    ):
        shifted ^= table.take(rows + byte)
    if len(far := np.flatnonzero(n_bytes > 255)):
        shifted[far] = shift(shifted[far], n_bytes[far] >> 8, place + 1)
    return shifted


def _shift_one_byte(registers: np.ndarray) -> np.ndarray:
    return _crc_table().take(registers & 255) ^ (registers >> 8)


@cache
def _crc_table() -> np.ndarray:
    remainders = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        remainders = (remainders >> 1) ^ (remainders & 1) * np.uint32(POLYNOMIAL)
    return remainders


@cache
def _shift_tables(place: int) -> np.ndarray:
    """For each byte of a register, its part in the shifted register, by the digit and then by the byte's value."""
    parts = [
        np.concatenate(
            [np.arange(256, dtype=np.uint32) << bits for bits in (0, 8, 16, 24)]
        )
    ]
    half = np.full(len(parts[0]), 128)
    for _ in range(255):
        last = parts[-1]
        parts.append(
            shift(shift(last, half, place - 1), half, place - 1)
            if place
            else _shift_one_byte(last)
        )
    return np.reshape(parts, (256, 4, 256)).transpose(1, 0, 2).reshape(4, -1)
