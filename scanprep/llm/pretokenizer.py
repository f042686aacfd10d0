"""Texts cut into the words that no BPE merge crosses. For use inside tasks.

The pattern is the costly step. Under ``SPLIT_PATTERN`` a word always starts at a space that no white space follows,
and nothing before that space depends on what comes after it. So texts are first cut there with array arithmetic,
and the pattern sees each distinct stretch of a block once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from scanprep.llm.blocks import SPACE, to_bytes_and_offsets, from_bytes, iter_blocks

# How the public 50k vocabularies cut a text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers that the Unicode tables of the regex package (2026.9) have, and those of tiktoken 0.14 lack.
NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
PIECE_BYTES = 1 << 19

_NEWER = "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", NEWER_CHARACTERS) + "]"
_WORDS = pa.list_(pa.string())
# The bytes that a white-space character can start with in UTF-8.
_MAY_START_SPACE = np.isin(np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3])


class Pretokenizer:
    """The matches of a pattern. The ``NEWER_CHARACTERS`` count as symbols, so that the words are those of tiktoken."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must have no capturing group.")

    def split(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """The bytes of the distinct words in a block of texts, and each text as a list of their numbers."""
        if self._pattern.pattern != SPLIT_PATTERN:
            return self._numbered_matches(texts)
        stretches, firsts = _split_segments(texts)
        words, numbers = self._numbered_matches(stretches.dictionary)
        running = numbers.take(stretches.indices)
        return words, pa.ListArray.from_arrays(
            running.offsets.take(firsts), running.values
        )

    def _numbered_matches(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        lists = pa.concat_arrays(
            [
                pa.array([], _WORDS),
                *map(self._matches, iter_blocks([texts], PIECE_BYTES)),
            ]
        )
        words = lists.values.cast(pa.binary()).dictionary_encode()
        return words.dictionary, pa.ListArray.from_arrays(lists.offsets, words.indices)

    def _matches(self, texts: pa.Array) -> pa.ListArray:
        def words(text: str, masked: str | None) -> list[str]:
            if masked is None:
                return self._pattern.findall(text)
            return [
                text[slice(*match.span())] for match in self._pattern.finditer(masked)
            ]

        affected = pc.if_else(pc.match_substring_regex(texts, _NEWER), texts, None)
        masks = pc.replace_substring_regex(
            affected, _NEWER, "\N{REPLACEMENT CHARACTER}"
        )
        return pa.array(map(words, texts.to_pylist(), masks.to_pylist()), _WORDS)


def _split_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All stretches in running order, and the number of them before each text and at the end."""
    data, offsets = to_bytes_and_offsets(texts)
    codes = np.frombuffer(data, np.uint8)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (codes[:-1] == SPACE) & ~_MAY_START_SPACE[codes[1:]]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return from_bytes(
        data, starts, pa.large_string()
    ).dictionary_encode(), starts.searchsorted(offsets)
