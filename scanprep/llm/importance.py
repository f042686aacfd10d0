"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams.

Both corpora are modeled as bags of hashed n-grams, and a document's weight is its log-likelihood ratio of target
to raw corpus. Adding Gumbel noise and taking the top scores samples without replacement in proportion to the
likelihood ratio (Xie et al., 2023). Logs are fixed-point integers (thousandths), so sums are order-independent.

N-grams are never materialized. Each text is normalized to words separated by single spaces and scanned once for
its running CRCs, and an n-gram's CRC-32 is derived from those at its start and end; see ``prefix_crc``.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.blocks import (
    SPACE,
    to_bytes_and_offsets,
    build_normalization_table,
    iter_blocks,
    apply_per_block,
    text_or_empty,
)
from scanprep.llm.prefix_crc import RunningCrcs, crc_between
from scanprep.operators.ordering import number_rows
from scanprep.session import materialize

LOG_SCALE = 1000
# The log ratios are broadcast, at four bytes per bucket.
MAX_BUCKETS = 1 << 22
BLOCK_BYTES = 1 << 20
WORDS_PER_STEP = 1 << 15
QUANTILE_ACCURACY = 10_000

_FOLDING = build_normalization_table(string.digits)


class _WordBuffer(NamedTuple):
    """The words of a batch of texts in a single buffer, each followed by one space."""

    data: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class NgramFeatures:
    """Space-joined n-grams of up to ``max_words`` words, hashed into buckets with CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """

    max_words: int = 3
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word, and 1 to {MAX_BUCKETS} buckets."
            )

    def buckets(self, words: _WordBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash bucket of every n-gram, in batches of bounded size."""
        prefix_crcs = RunningCrcs(words.data)
        word_starts = np.append(0, np.flatnonzero(words.data == SPACE) + 1)
        all_text_idx = np.repeat(
            np.arange(len(words.n_words), dtype=np.int32), words.n_words
        )
        for batch_start in range(0, len(all_text_idx), WORDS_PER_STEP):
            batch_end = batch_start + WORDS_PER_STEP + self.max_words - 1
            text_idx = all_text_idx[batch_start:batch_end]
            offsets = word_starts[batch_start : batch_end + 1]
            starts, ends = offsets[:-1], offsets[1:] - 1
            start_crcs = prefix_crcs.before(starts)
            end_crcs = prefix_crcs.before(ends)
            for shift in range(min(self.max_words, len(text_idx))):
                n = min(WORDS_PER_STEP, len(text_idx) - shift)
                crcs = crc_between(
                    start_crcs[:n],
                    end_crcs[shift : shift + n],
                    ends[shift : shift + n] - starts[:n],
                )
                in_same_text = text_idx[:n] == text_idx[shift : shift + n]
                yield text_idx[:n][in_same_text], crcs[in_same_text] % self.n_buckets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios (``gains``) that each feature occurrence adds to a document's weight."""

    features: NgramFeatures
    gains: np.ndarray


def count_features(
    docs: DataFrame, features: NgramFeatures = NgramFeatures(), text_col: str = "text"
) -> np.ndarray:
    """Count occurrences of each bucket across all texts. A task emits at most one row per bucket, regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for texts in iter_blocks((batch[0] for batch in batches), BLOCK_BYTES):
            for _, buckets in features.buckets(_build_word_buffer(texts)):
                np.add.at(counts, buckets, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n")).toArrow()
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    text_col: str = "text",
) -> ImportanceModel:
    """Fit per-bucket log probability ratios of ``target`` to ``docs`` over all texts. Both must have ``text_col``.

    Counts use add-one smoothing, so an empty table yields the uniform distribution.
    Null texts have no features, and duplicate rows are all counted.
    """
    raw_counts, target_counts = (
        count_features(df, features, text_col) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(raw_counts.sum())
        / (raw_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        features, np.floor(LOG_SCALE * np.log(ratios)).astype(np.int32)
    )


def compute_importance_weights(
    docs: DataFrame, model: ImportanceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the sum of feature log ratios), computed over each full text.

    All three are 0 for a null text or one with no words. A text of any length needs about ten times its size
    in memory. Existing columns with these names are replaced. No shuffle is required.
    """
    features = model.features
    log_ratios = docs.sparkSession.sparkContext.broadcast(model.gains)
    output_cols = ["n_words", "n_features", "weight"]

    def compute_weights(texts: pa.Array) -> pa.Array:
        words = _build_word_buffer(texts)
        n_features, weights = np.zeros((2, len(texts)), np.int64)
        for text_idx, buckets in features.buckets(words):
            n_features += np.bincount(text_idx, minlength=len(texts))
            weights += np.bincount(
                text_idx, log_ratios.value[buckets], len(texts)
            ).astype(np.int64)
        return pa.StructArray.from_arrays(
            [words.n_words, n_features, weights], output_cols
        )

    stats = apply_per_block(
        compute_weights,
        text_or_empty(text_col),
        ", ".join(f"{name} bigint" for name in output_cols),
        BLOCK_BYTES,
    )
    return docs.withColumns({name: stats[name] for name in output_cols})


def sample_documents(
    weighted_docs: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``score`` (weight plus Gumbel noise) and ``rank`` (starting at 1 for sampled rows, otherwise null).

    Samples the top ``share`` by score of the rows with at least ``min_words`` words. The sample size is rounded down,
    so small or empty inputs yield no sample. The noise depends only on the seed and the id, with a null id treated as
    an empty string. Ties are broken by ascending id, nulls last. Duplicate rows are ranked individually and get
    consecutive ranks. Existing columns with these two names are replaced.

    The input is materialized once, so drop unneeded columns first. Only rows near the top are sorted.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share to draw must lie between 0 and 1, not {share}.")
    scored = weighted_docs.drop("rank").withColumn(
        "score", F.col("weight") + _gumbel_noise(seed, id_col)
    )
    sort_keys = {
        "score": F.col("score"),
        "id": F.col(id_col),
        "copy": F.monotonically_increasing_id(),
    }
    columns = {
        "row": F.struct("*"),
        "competes": F.col("n_words") >= min_words,
        **sort_keys,
    }
    rows = materialize(
        scored.select(*(column.alias(name) for name, column in columns.items()))
    )

    # The quantile sketch has bounded rank error, so every sampled row scores at or above this cutoff.
    cutoff = F.percentile_approx(
        "score", max(1 - share - 4 / QUANTILE_ACCURACY, 0), QUANTILE_ACCURACY
    )
    n_eligible, min_score = rows.where("competes").agg(F.count("*"), cutoff).first()
    sample_size = math.floor(Fraction(str(share)) * n_eligible)
    is_candidate = F.col("competes") & (F.col("score") >= (min_score or 0))
    ranked = number_rows(
        rows.where(is_candidate),
        [F.desc("score"), F.asc_nulls_last("id"), "copy"],
        "rank",
        start=1,
    )
    top_rows = ranked.select(
        "row.*", F.when(F.col("rank") <= sample_size, F.col("rank")).alias("rank")
    )
    return top_rows.union(rows.where(~is_candidate).select("row.*", F.lit(None)))


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    text_col: str = "text",
    **sample_kwargs,
) -> DataFrame:
    """Return the sampled documents with all original and computed columns. ``sample_kwargs`` is passed to ``sample_documents``."""
    weighted_docs = compute_importance_weights(
        docs, fit_importance_model(docs, target, features, text_col), text_col
    )
    return sample_documents(weighted_docs, **sample_kwargs).where(F.isnotnull("rank"))


def _build_word_buffer(texts: pa.Array) -> _WordBuffer:
    data, offsets = to_bytes_and_offsets(texts)
    normalized = np.insert(
        np.frombuffer(data.translate(_FOLDING), np.uint8), offsets[1:], SPACE
    )
    in_word = normalized != SPACE
    follows_word = np.append(False, in_word[:-1] & ~in_word[1:])
    word_offsets = np.searchsorted(
        np.flatnonzero(follows_word), offsets + np.arange(len(offsets))
    )
    return _WordBuffer(normalized[in_word | follows_word], np.diff(word_offsets))


def _gumbel_noise(seed: int, id_col: str) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty(id_col)), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-LOG_SCALE * F.ln(-F.ln(uniform)))
