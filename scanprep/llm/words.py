"""Tokenization and shingling for batches of texts, run on executors.

Arrow tokenizes the texts and dictionary-encodes the words, so expensive operations run once per distinct
word and the rest is vectorized array arithmetic.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_CHUNK = 1024 * 1024
PUNCTUATION = string.punctuation + "¡¿«»‹›‘’‚“”„…–—。，、！？：；"

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in input order: word ``i`` is ``vocabulary[codes[i]]``, from text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def where(self, vocabulary_mask: pa.Array) -> TokenizedTexts:
        """Filter the words using a boolean mask over the vocabulary."""
        word_mask = vocabulary_mask.to_numpy(zero_copy_only=False)[self.codes]
        return self._replace(codes=self.codes[word_mask], owners=self.owners[word_mask])

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in input order."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.list_flatten(word_lists).dictionary_encode()
    words = TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).to_numpy(),
        len(texts),
    )
    return words.where(pc.not_equal(words.vocabulary, ""))


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize, lowercase and strip surrounding punctuation. Punctuation-only tokens are dropped."""
    words = split_words(texts)
    vocabulary = pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
    return words._replace(vocabulary=vocabulary).where(pc.not_equal(vocabulary, ""))


def shingle_sets(
    words: TokenizedTexts,
    size: int,
    predicate: Callable[[np.ndarray], np.ndarray] | None = None,
) -> list[np.ndarray]:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit hashes, optionally filtered by ``predicate``.

    A non-empty text with fewer than ``size`` words produces a single shingle.
    """
    n_words = len(words.codes)
    hashes = np.pad(words.hashes(), (0, size))
    text_indices = np.pad(words.owners, (0, size), constant_values=-1)
    shingles = np.zeros(n_words, np.uint64)
    for offset in range(size):
        in_same_text = text_indices[offset : offset + n_words] == words.owners
        shingles = mix_hashes(
            shingles + hashes[offset : offset + n_words] * in_same_text
        )
    is_shingle_start = in_same_text | (np.diff(words.owners, prepend=-1) != 0)
    if predicate is not None:
        is_shingle_start &= predicate(shingles)
    end_offsets = np.bincount(
        words.owners[is_shingle_start], minlength=words.n_texts
    ).cumsum()
    return [
        _distinct(text_shingles)
        for text_shingles in np.split(shingles[is_shingle_start], end_offsets)[:-1]
    ]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_hash_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    """Convert arrays of unsigned hashes to an ``array<bigint>`` column."""
    values = np.concatenate([np.empty(0, np.uint64), *rows]).view(np.int64)
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)], dtype=np.int32), values
    )


def iter_chunk_indices(
    texts: pa.Array, chunk_bytes: int = BYTES_PER_CHUNK
) -> Iterator[np.ndarray]:
    """Yield row indices for chunks of roughly ``chunk_bytes`` bytes, grouping texts of similar length."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    sorted_indices = np.argsort(sizes, kind="stable")
    chunk_ids = sizes[sorted_indices].cumsum() // chunk_bytes
    yield from np.split(sorted_indices, np.flatnonzero(np.diff(chunk_ids)) + 1)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = BYTES_PER_CHUNK,
) -> Column:
    """Apply ``function`` as an Arrow UDF, calling it on chunks of whole texts to limit memory usage."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunk_indices = list(iter_chunk_indices(texts, chunk_bytes))
        results = pa.concat_arrays(
            [function(texts.take(indices)) for indices in chunk_indices]
        )
        # Python workers are reused across tasks, so Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return results.take(np.argsort(np.concatenate(chunk_indices)))

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first_occurrence = np.ones(len(values), bool)
    is_first_occurrence[1:] = values[1:] != values[:-1]
    return values[is_first_occurrence]
