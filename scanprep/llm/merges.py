"""The merges of a byte-level BPE vocabulary, replayed over many words at once. For use inside tasks.

All words lie in one linked list of tokens, and an inverted index lists the positions of every pair that some
merge joins. Merges are taken in rank order. Each is applied at all its positions in one step, and only the
pairs beside the new tokens are looked up and filed again.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from scanprep.llm.blocks import to_bytes_and_offsets


class Merges:
    """The pair of tokens that each token of a vocabulary is made of. A token's id is the rank of its merge.

    Wherever a token comes about, its bytes were merged just as they would be on their own. So the last two
    parts of those bytes are the only pair that ever makes it.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary needs a token for every byte, and no rank twice."
            )
        self.no_token = max(ranks.values()) + 1
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        made = [
            (*pair, rank)
            for token, rank in ranks.items()
            if (pair := _find_final_merge(token, ranks))
        ]
        lefts, rights, results = np.array(
            [*sorted(made), (self.no_token,) * 3], np.int32
        ).T
        self._keys = self._key(lefts, rights)
        self._results = results
        self.doublings = set(results[lefts == rights].tolist())
        # Trained vocabularies have none of these: tokens that are part of a merge of lower rank.
        self.out_of_order = set(lefts[lefts > results].tolist()) | set(
            rights[rights > results].tolist()
        )

    def rank_of(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """The merge that joins each pair of tokens, or ``no_token``."""
        keys = self._key(lefts, rights)
        found = self._keys.searchsorted(keys)
        return np.where(self._keys[found] == keys, self._results[found], self.no_token)

    def _key(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        return lefts.astype(np.int64) << 32 | rights


class _PairIndex:
    """The positions of the pairs that wait for each merge. Outdated entries are dropped when they are read."""

    def __init__(self, n_positions: int, no_token: int):
        self._no_token = no_token
        self._rank_at = np.full(n_positions, no_token, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        bounds = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
        for start, stop in pairwise(bounds):
            if start < stop and (rank := ranks.item(start)) != self._no_token:
                if rank not in self._positions:
                    heapq.heappush(self.waiting, rank)
                self._positions.setdefault(rank, []).append(positions[start:stop])

    def forget(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = self._no_token

    def take_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.waiting)
        positions = np.concatenate(self._positions.pop(rank))
        return rank, positions[self._rank_at[positions] == rank]


def replay_merges(words: pa.Array, merges: Merges) -> pa.ListArray:
    """The tokens of each word, as if its pair of lowest rank were merged again and again, the leftmost on ties."""
    data, offsets = to_bytes_and_offsets(words)
    # Every word stands between two gaps, which merge with nothing.
    tokens = np.insert(
        merges.byte_tokens[np.frombuffer(data, np.uint8)], offsets, merges.no_token
    )
    gaps = offsets + np.arange(len(offsets))
    everywhere = np.arange(len(tokens), dtype=np.int32)
    preceding = everywhere - 1
    following = everywhere + 1
    index = _PairIndex(len(tokens), merges.no_token)
    index.file(everywhere[:-1], merges.rank_of(tokens[:-1], tokens[1:]))

    while index.waiting:
        rank, places = index.take_lowest()
        if not len(places):
            continue
        if rank in merges.out_of_order:
            # The new token may take its neighbour before this merge goes on, so each word makes a single step.
            places = np.unique(places)
            is_first = np.diff(gaps.searchsorted(places), prepend=-1) != 0
            index.file(places[~is_first], np.full(np.count_nonzero(~is_first), rank))
            places = places[is_first]
        elif rank in merges.doublings:
            places = _select_non_overlapping_pairs(np.unique(places), following)
        absorbed = following[places]
        beyond = following[absorbed]
        tokens[places], tokens[absorbed] = rank, merges.no_token
        following[places], preceding[beyond] = beyond, places
        index.forget(absorbed)
        touched = np.concatenate([preceding[places], places])
        index.file(touched, merges.rank_of(tokens[touched], tokens[following[touched]]))

    left = np.flatnonzero(tokens != merges.no_token)
    return pa.ListArray.from_arrays(
        left.searchsorted(gaps).astype(np.int32), tokens[left]
    )


def _select_non_overlapping_pairs(
    places: np.ndarray, following: np.ndarray
) -> np.ndarray:
    """Pairs of equal tokens overlap, as in ``aaaa``; from the left, each one that is merged uses up the next."""
    numbers = np.arange(len(places))
    starts_run = np.append(True, following[places[:-1]] != places[1:])
    return places[(numbers - np.maximum.accumulate(numbers * starts_run)) % 2 == 0]


def _find_final_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """The two parts that the token's own bytes come down to, if they do."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        options = [
            (ranks[a + b], place)
            for place, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not options:
            return None
        place = min(options)[1]
        parts[place : place + 2] = [parts[place] + parts[place + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
