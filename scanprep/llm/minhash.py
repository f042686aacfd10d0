"""Circulant MinHash (Li and Li, 2022) on sets of shingle hashes, for use inside tasks.

One permutation shuffles the shingles, and the circular shifts of a second give all coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from scanprep.llm.words import mix_hashes

SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """The signature's shape. With the defaults, a pair at similarity 0.75 is missed once in 190,000 times."""

    n_bands: int = 32
    rows_per_band: int = 4
    universe: int = 1 << 22
    seed: int = 42

    def miss_probability(self, similarity: float) -> float:
        """The chance that two sets of this Jaccard similarity agree on no band."""
        return (1 - similarity**self.rows_per_band) ** self.n_bands

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and the circulant one followed by its own start, so that shifts wrap."""
        random = np.random.default_rng(self.seed)
        initial, circulant = (
            random.permutation(np.arange(self.universe, dtype=np.uint32))
            for _ in range(2)
        )
        return initial, np.pad(
            circulant, (0, self.n_bands * self.rows_per_band - 1), "wrap"
        )

    def signatures(
        self, sets: list[np.ndarray], permutations: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """One row per set. Coordinate ``k`` is the least value of the circulant permutation shifted by ``k``."""
        initial, circulant = permutations
        shifts = np.lib.stride_tricks.sliding_window_view(
            circulant, self.n_bands * self.rows_per_band
        )
        signatures = np.full((len(sets), shifts.shape[1]), self.universe, np.uint32)
        for signature, shingles in zip(signatures, sets):
            positions = initial[shingles % self.universe]
            for start in range(0, len(positions), SHINGLES_PER_BATCH):
                np.minimum(
                    signature,
                    shifts[positions[start : start + SHINGLES_PER_BATCH]].min(axis=0),
                    out=signature,
                )
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """A hash of each band's number and coordinates."""
        keys = np.arange(self.n_bands, dtype=np.uint64) << 32
        for row in range(self.rows_per_band):
            keys = mix_hashes(keys + signatures[:, row :: self.rows_per_band])
        return keys
