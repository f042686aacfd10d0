"""Encode and decode texts with a byte-level BPE vocabulary by replaying its merges over the corpus.

Each task reads its partition in large blocks, splits each block into words, and applies the vocabulary's
merges once to the block's distinct words; see ``merges``. The merge cost of a word is therefore independent
of its frequency, and neither texts nor words are shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from scanprep import storage
from scanprep.llm.blocks import (
    to_bytes_and_offsets,
    from_bytes,
    apply_per_block,
    text_or_empty,
)
from scanprep.llm.merges import Merges, replay_merges
from scanprep.llm.pretokenizer import PIECE_BYTES, SPLIT_PATTERN, Pretokenizer

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# The vocabulary is broadcast, at about 40 bytes per token.
MAX_TOKENS = 1 << 21
MERGE_BATCH_BYTES = 8 << 20

_PACKED_ID = np.dtype("<u4")


class Vocabulary:
    """A BPE vocabulary: ranked tokens, their merges, and the pre-tokenization pattern; see ``pretokenizer``."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(0 <= rank < MAX_TOKENS for rank in ranks.values()):
            raise ValueError(f"Ranks must lie between 0 and {MAX_TOKENS - 1}.")
        self._pretokenizer = Pretokenizer(pattern)
        self._merges = Merges(ranks)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(self._merges.no_token)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a block of texts as token ids. A word that is already a token maps to it directly, bypassing merges."""
        words, word_indices = self._pretokenizer.split(texts)
        lookup_ids = pc.index_in(words, self._tokens)
        whole_word_ids = lookup_ids.drop_null()
        needs_merging = lookup_ids.is_null()
        single_token_lists = pa.ListArray.from_arrays(
            np.arange(len(whole_word_ids) + 1, dtype=np.int32), whole_word_ids
        )
        encoded_words = pa.concat_arrays(
            [
                single_token_lists,
                replay_merges(words.filter(needs_merging), self._merges),
            ]
        )
        ids_per_occurrence = encoded_words.take(
            pc.sort_indices(pc.sort_indices(needs_merging))
        ).take(word_indices.values)
        return pa.ListArray.from_arrays(
            ids_per_occurrence.offsets.take(word_indices.offsets),
            ids_per_occurrence.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = np.append(
            0, ids.value_lengths().fill_null(0).to_numpy().cumsum()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a file with one Base64 token and its rank per line. Defaults to the 50k ranks in ``$TOKENIZER_DIR``."""
    fields = storage.read_file(
        path or storage.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    ).split()
    return Vocabulary(
        dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        ),
        pattern,
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
    block_bytes: int = MERGE_BATCH_BYTES,
) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids`` and ``n_tokens``. Special tokens are treated as plain text.

    Ids are returned as an array or, if ``packed``, as the little-endian uint32 bytes that trainers read.
    ``round_trip`` also decodes them in the same task, adding the binary column ``decoded``.

    Null and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. A text longer than
    ``block_bytes`` is processed whole, even if it is a single word. Every row is encoded, including duplicates,
    and empty input gives empty output. Existing columns with the output names are replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = {"n_tokens": "bigint", "token_ids": "binary" if packed else "array<int>"}
    fields |= {"decoded": "binary"} if round_trip else {}

    def encode_block(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        columns = [
            ids.value_lengths().cast(pa.int64()),
            _pack_token_ids(ids) if packed else ids,
        ]
        return pa.StructArray.from_arrays(
            columns + ([broadcast_vocab.value.decode(ids)] if round_trip else []),
            list(fields),
        )

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encoded = apply_per_block(
        encode_block, text_or_empty(text_col), schema, block_bytes
    )
    return docs.withColumns({name: encoded[name] for name in fields})


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids (array or packed) into ``decoded``, replacing any existing column of that name.

    The result is binary because a token sequence may end mid-character. It is null if the ids are null, contain
    a null or out-of-vocabulary id, or are packed with a truncated final id.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    ids = F.col(ids_col)
    if isinstance(df.select(ids).schema[0].dataType, BinaryType):
        aligned_ids = F.when(F.octet_length(ids) % _PACKED_ID.itemsize == 0, ids)
        decoded = apply_per_block(
            lambda block: broadcast_vocab.value.decode(_unpack_token_ids(block)),
            aligned_ids,
            "binary",
            PIECE_BYTES,
        )
    else:
        decoded = apply_per_block(
            lambda block: broadcast_vocab.value.decode(block),
            ids,
            "binary",
            PIECE_BYTES,
            pc.list_value_length,
        )
    return df.withColumn("decoded", decoded)


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy().astype(np.int64) * _PACKED_ID.itemsize
    return from_bytes(
        ids.values.to_numpy().astype(_PACKED_ID), offsets, pa.large_binary()
    ).cast(pa.binary())


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, byte_offsets = to_bytes_and_offsets(packed.fill_null(b""))
    token_offsets = (byte_offsets // _PACKED_ID.itemsize).astype(np.int32)
    return pa.ListArray.from_arrays(
        token_offsets,
        np.frombuffer(data, _PACKED_ID).astype(np.int64),
        mask=packed.is_null(),
    )
