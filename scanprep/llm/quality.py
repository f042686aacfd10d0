"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions each vote a document clean or junk, or abstain. Expectation-maximisation (Dawid
and Skene, 1979) estimates their per-class accuracy from their agreement across the corpus. The posterior
labels are then used to train a linear scorer on hashed word features. It scores every document, including
those on which the labelling functions abstain or disagree.

Junk without spaces is tokenized as one very long word, so long words also get character-level checks. A flagged
word (a blob) is weighted by the number of typical words that would span the same length.
"""

from __future__ import annotations

import base64
import re
import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep.llm.fitting import fit_on_sample, minimize, sigmoid, sampling_columns
from scanprep.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    iter_chunk_indices,
    mix_hashes,
    split_words,
)
from scanprep.session import materialize

N_FEATURES = 1 << 18
L2_PENALTY = 1e-5
EM_STEPS = 100
CLEAN, ABSTAIN, JUNK = 1, 0, -1

# Regex patterns for word-level traits.
WORD_PATTERNS = {
    "symbol": r"^[^\pN@]*[#$%&*+<=>\\^_|~{}][^\pN@]*$",
    "emphatic": r"[!?]{2}|[#$%&*=~^]{2}",
    "letterless": r"^[^\pL\pN]+$",
    "malformed": r"^[^\pN@]*(^|[^\pL\pM\pN\pZ\p{Pe}\p{Pf}\"'.])[^\pL\pM\pN\p{Pe}\p{Pf}\"']$",
    "numeric": r"^[^\pL]*\pN[^\pL]*$",
    "long": r"^.{5}",
    "mid_sentence": r"[^.!?。！？।؟\"'\p{Pe}\p{Pf}]$",
}
# Checks for words of at least BLOB_CHARACTERS. URLs and scripts written without spaces are not penalised for length.
BLOB_CHARACTERS = 64
BLOB_TESTS = {
    "unbroken": lambda word: "://" not in word and len(word.encode()) < 1.5 * len(word),
    "encoded": re.compile(r"[A-Za-z0-9+/=_-]+").fullmatch,
    "monotonous": lambda word: len(zlib.compress(word.encode(), 1))
    < len(word.encode()) / 5,
}
CHARACTERS_PER_WORD = 6
SYNTHETIC_JUNK_EXAMPLES = 16
TRAITS = (*WORD_PATTERNS, "shouted", *BLOB_TESTS, "echo", "recent", "repeated_phrase")


class LabellingFunction(NamedTuple):
    """A rule that votes on the fraction of words with a trait. Abstains between thresholds or below ``min_words``."""

    trait: str
    clean_up_to: float
    junk_from: float
    min_words: int = 1


LABELLING_FUNCTIONS = (
    LabellingFunction("symbol", 0.05, 0.25),
    LabellingFunction("emphatic", 0.05, 0.25),
    LabellingFunction("letterless", 0.1, 0.3),
    LabellingFunction("malformed", 0.1, 0.25),
    LabellingFunction("numeric", 0.2, 0.5, min_words=20),
    LabellingFunction("long", 0.8, 0.95, min_words=50),
    LabellingFunction("mid_sentence", 0.97, 0.99, min_words=100),
    LabellingFunction("shouted", 0.1, 0.5, min_words=3),
    LabellingFunction("echo", 0.1, 0.35, min_words=3),
    LabellingFunction("recent", 0.2, 0.4, min_words=5),
    LabellingFunction("repeated_phrase", 0.3, 0.6, min_words=10),
    *(LabellingFunction(trait, 0.1, 0.5) for trait in BLOB_TESTS),
)


@dataclass(frozen=True)
class LabelModel:
    """The clean class prior and each labelling function's per-class accuracy, excluding abstentions."""

    clean_share: float
    accuracy_on_clean: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to the distinct vote patterns and their document counts.

        Pseudocounts keep the estimates away from 0 and 1, and accuracies are clamped to be no worse than chance.
        """
        p_clean = 0.95 * 0.3 ** (votes == JUNK).sum(axis=1)
        for _ in range(EM_STEPS):
            n_clean = counts * p_clean
            n_junk = counts * (1 - p_clean)
            clean_acc = (n_clean @ (votes == CLEAN) + 9) / (
                n_clean @ (votes != ABSTAIN) + 10
            )
            junk_acc = (n_junk @ (votes == JUNK) + 1) / (
                n_junk @ (votes != ABSTAIN) + 3
            )
            model = cls(
                (n_clean.sum() + 2) / (counts.sum() + 3),
                clean_acc,
                np.maximum(junk_acc, 1 - clean_acc),
            )
            p_clean = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is clean given its votes."""
        clean_log_ratio = np.log(self.accuracy_on_clean / (1 - self.accuracy_on_junk))
        junk_log_ratio = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_clean))
        prior_log_odds = np.log(self.clean_share / (1 - self.clean_share))
        return sigmoid(
            prior_log_odds
            + (votes == CLEAN) @ clean_log_ratio
            - (votes == JUNK) @ junk_log_ratio
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer on hashed features, and the label model that produced its training labels."""

    weights: np.ndarray
    bias: float
    labels: LabelModel

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is clean, or 0 if it has no words."""
        words = split_words(texts)
        traits, word_weights, lengths = _extract_traits(words)
        sums = np.bincount(
            words.owners,
            word_weights * self.weights[_extract_features(words, traits)].sum(axis=0),
            len(texts),
        )
        return pa.array(
            sigmoid(self.bias + sums / np.maximum(lengths, 1)) * (lengths > 0)
        )


def fit_quality_model(
    docs: DataFrame,
    text_col: str = "text",
    max_texts: int = 5000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Fit a quality model on unlabelled documents.

    The label model uses the votes on all documents. The scorer is fitted on at most ``max_texts`` full texts within
    ``max_bytes`` in total, sampled evenly across vote patterns. A few corrupted excerpts are added as examples of junk
    without spaces, in case the corpus has none. Empty input yields a model that keeps every text containing a word.
    """
    texts = docs.select(F.make_valid_utf8(F.col(text_col)).alias("text")).dropna()
    pattern = apply_text_udf(
        lambda batch: pa.array(_pack_votes(apply_labelling_functions(batch))),
        "text",
        "bigint",
    )
    sampling_index = materialize(
        texts.select(*sampling_columns(), pattern.alias("group"))
    )
    # The collected result is bounded by the 3 ** len(LABELLING_FUNCTIONS) possible vote patterns.
    pattern_counts = sampling_index.groupBy("group").count().toArrow().sort_by("group")
    label_model = LabelModel.fit(
        _unpack_votes(pattern_counts["group"].to_pylist()),
        pattern_counts["count"].to_numpy(),
    )

    def fit(patterns: list[int], sample: pa.Array) -> np.ndarray:
        synthetic_junk = _generate_unspaced_junk(sample[-SYNTHETIC_JUNK_EXAMPLES:])
        targets = np.append(
            label_model.posterior(_unpack_votes(patterns)),
            np.zeros(len(synthetic_junk)),
        )
        return np.append(
            *_fit_scorer(pa.concat_arrays([sample, synthetic_junk]), targets)
        )

    params = fit_on_sample(texts, sampling_index, max_texts, max_bytes, fit)
    return QualityModel(np.float32(params[:-1]), float(params[-1]), label_model)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add or overwrite ``quality_score``, the probability that the full text is clean, and the ``kept`` flag.

    Scores depend only on each row's text, so duplicate rows and nulls in other columns have no effect. Length
    alone is not penalised, but null or blank text scores 0. The threshold is inclusive. Empty input produces
    empty output.
    """
    score = apply_text_udf(model.score, F.make_valid_utf8(F.col(text_col)), "double")
    return docs.withColumn("quality_score", score).withColumn(
        "kept", F.col("quality_score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, preserving the input schema."""
    return docs.where(
        apply_text_udf(model.score, F.make_valid_utf8(F.col(text_col)), "double")
        >= threshold
    )


def apply_labelling_functions(texts: pa.Array) -> np.ndarray:
    """Return the vote matrix for ``LABELLING_FUNCTIONS``, with one row per text."""
    words = split_words(texts)
    traits, word_weights, lengths = _extract_traits(words)
    votes = []
    for lf in LABELLING_FUNCTIONS:
        has_trait = (traits & (1 << TRAITS.index(lf.trait))) != 0
        fraction = np.bincount(
            words.owners[has_trait], word_weights[has_trait], len(texts)
        ) / np.maximum(lengths, 1)
        conditions = [
            lengths < lf.min_words,
            fraction >= lf.junk_from,
            fraction <= lf.clean_up_to,
        ]
        votes.append(np.select(conditions, [ABSTAIN, JUNK, CLEAN], ABSTAIN))
    return np.column_stack(votes)


def _extract_traits(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``TRAITS`` bitmask and weight of each word occurrence, and the weighted word count of each text."""
    matches = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_PATTERNS.values()
    ]
    matches.append(
        pc.and_(
            pc.utf8_is_upper(words.vocabulary),
            pc.greater(pc.utf8_length(words.vocabulary), 2),
        )
    )
    vocab_bits = sum(
        match.to_numpy(zero_copy_only=False).astype(np.uint16) << bit
        for bit, match in enumerate(matches)
    )
    sizes = pc.utf8_length(words.vocabulary).to_numpy()
    word_weights = np.ones(len(words.vocabulary), np.float32)
    for i in np.flatnonzero(sizes >= BLOB_CHARACTERS):
        for trait, has_trait in BLOB_TESTS.items():
            if has_trait(words.vocabulary[i].as_py()):
                vocab_bits[i], word_weights[i] = (
                    vocab_bits[i] | 1 << TRAITS.index(trait),
                    sizes[i] // CHARACTERS_PER_WORD,
                )
    # Include the text index in the key so that repetition is only detected within a text.
    word_keys = mix_hashes(((words.owners + 1) << 32 | words.codes).astype(np.uint64))
    lagged = [np.pad(word_keys, (lag, 0))[: len(word_keys)] for lag in (1, 2, 3)]
    trigrams = mix_hashes(mix_hashes(lagged[1]) + lagged[0]) + word_keys
    repeats = [
        word_keys == lagged[0],
        (word_keys == lagged).any(axis=0),
        pd.Series(trigrams).duplicated().to_numpy(),
    ]
    repeat_bits = sum(
        flag.astype(np.uint16) << bit
        for bit, flag in enumerate(repeats, TRAITS.index("echo"))
    )
    word_weights = word_weights[words.codes]
    return (
        vocab_bits[words.codes] + repeat_bits,
        word_weights,
        np.bincount(words.owners, word_weights, words.n_texts),
    )


def _generate_unspaced_junk(texts: pa.Array) -> pa.Array:
    """Generate junk from each text's prefix by removing whitespace, hex or Base64 encoding, and repeating characters."""
    examples = []
    for prefix in pc.utf8_slice_codeunits(texts, 0, 16 * BLOB_CHARACTERS).to_pylist():
        unspaced, compressed = "".join(prefix.split()), zlib.compress(prefix.encode())
        cjk = "".join(chr(ord("一") + byte) for byte in compressed[-3:])
        examples += [
            unspaced,
            compressed.hex(),
            base64.b64encode(compressed).decode(),
            unspaced[:5] * 99,
            cjk * 99,
        ]
    return pa.array([text for text in examples if _is_blob(text)], pa.string())


def _is_blob(word: str) -> bool:
    return len(word) >= BLOB_CHARACTERS and any(
        has_trait(word) for has_trait in BLOB_TESTS.values()
    )


def _extract_features(words: TokenizedTexts, trait_bits: np.ndarray) -> np.ndarray:
    """Return three hashed features per word: the word, its traits, and its traits paired with the previous word's.

    Blobs are effectively unique, so they all map to the same word feature.
    """
    is_blob = trait_bits & sum(1 << TRAITS.index(trait) for trait in BLOB_TESTS) != 0
    traits = trait_bits.astype(np.uint64) + 1
    prev_traits = np.roll(traits, 1) * (np.diff(words.owners, prepend=-1) == 0)
    hashes = np.stack(
        [
            words.hashes() * ~is_blob,
            mix_hashes(traits),
            mix_hashes(traits << 32 | prev_traits),
        ]
    )
    return (hashes & (N_FEATURES - 1)).view(np.int64)


def _fit_scorer(texts: pa.Array, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft targets, with feature counts normalised by each text's word count."""
    entries, is_seen = [], np.zeros(N_FEATURES, bool)
    for chunk_indices in iter_chunk_indices(texts):
        words = split_words(texts.take(chunk_indices))
        traits, word_weights, lengths = _extract_traits(words)
        keys, inverse = np.unique(
            words.owners * N_FEATURES + _extract_features(words, traits),
            return_inverse=True,
        )
        text_indices, features = np.divmod(keys, N_FEATURES)
        counts = np.bincount(
            inverse.ravel(), np.broadcast_to(word_weights, inverse.shape).ravel()
        )
        entries.append(
            (
                np.int32(chunk_indices[text_indices]),
                np.int32(features),
                counts / lengths[text_indices],
            )
        )
        is_seen[features] = True
    rows, features, values = map(np.concatenate, zip(*entries))
    entries.clear()
    seen_features = np.flatnonzero(is_seen)
    columns = (is_seen.cumsum(dtype=np.int32) - 1)[features]
    n_samples = max(len(texts), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[-1] + np.bincount(rows, values * params[columns], len(texts))
        errors = (sigmoid(logits) - targets) / n_samples
        gradient = np.append(
            np.bincount(columns, values * errors[rows], len(seen_features)),
            errors.sum(),
        )
        loss = (np.logaddexp(0, logits) - targets * logits).sum() / n_samples
        return loss + L2_PENALTY / 2 * params @ params, gradient + L2_PENALTY * params

    *fitted_weights, bias = minimize(objective, len(seen_features) + 1, max_steps=60)
    weights = np.zeros(N_FEATURES, np.float32)
    weights[seen_features] = fitted_weights
    return weights, float(bias)


def _pack_votes(votes: np.ndarray) -> np.ndarray:
    return (votes + 1) @ 3 ** np.arange(len(LABELLING_FUNCTIONS))


def _unpack_votes(patterns: list[int]) -> np.ndarray:
    return (
        np.array(patterns, np.int64)[:, None]
        // 3 ** np.arange(len(LABELLING_FUNCTIONS))
        % 3
        - 1
    )
