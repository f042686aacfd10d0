"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, its n-grams and its entry in a lexicon built from all training
documents. Learned transition scores link adjacent words, so a text may switch language midway.
Documents have one language label each, so training sequences concatenate segments from different documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.chains import forward_backward
from scanprep.llm.fitting import collect_bounded_sample, minimize, sampling_columns
from scanprep.llm.frames import unique_column_name
from scanprep.llm.words import (
    TokenizedTexts,
    split_normalized_words,
    hash_strings,
    apply_text_udf,
    iter_chunk_indices,
)
from scanprep.session import materialize

UNDETERMINED = "und"
FEATURE_BITS = 18
# N-gram and affix sizes are in UTF-8 bytes, including the space that pads each end of a word.
NGRAM_SIZES = (2, 4)
AFFIX_SIZES = (2, 3, 5)
MAX_SEGMENT_WORDS = 30
SEGMENTS_PER_SEQUENCE = 3
MAX_EXCERPTS = 16
L2_PENALTY = 1.0
# The chunk size for scoring, in bytes, is this budget divided by the number of languages.
PIECE_BUDGET = 6 << 20


class Features(NamedTuple):
    """A sparse COO matrix with one row per distinct word and one column per hashed feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Multiply this matrix by each row of ``weights`` and stack the results."""
        return np.stack(
            [
                np.bincount(self.rows, self.values * vector[self.columns], n_rows)
                for vector in weights
            ]
        )


class Lexicon(NamedTuple):
    """Sorted hashes of frequent words. Each entry hashes a word's top language, frequency bucket and language count."""

    words: np.ndarray
    entries: np.ndarray

    def look_up(self, vocabulary: pa.Array) -> np.ndarray:
        hashes = hash_strings(vocabulary).view(np.int64)
        start, stop = (
            np.searchsorted(self.words, hashes, side) for side in ("left", "right")
        )
        return np.append(self.entries, 0)[np.where(start < stop, start, -1)].view(
            np.uint64
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF with a log prior, a row of feature weights and a row of transition scores per language."""

    languages: list[str]
    lexicon: Lexicon
    priors: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's dominant language and the expected fraction of its words in that language."""
        words, marginals = self._marginals(texts)
        lengths = words.lengths()
        shares = np.stack(
            [np.bincount(words.owners, p, len(texts)) for p in marginals.T]
        ) / np.maximum(lengths, 1)
        names = pc.if_else(
            lengths > 0,
            pa.array(self.languages).take(shares.argmax(axis=0)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [names, shares.max(axis=0).round(9)], ["lang_pred", "score"]
        )

    def label(self, texts: pa.Array) -> pa.Array:
        """Return each text's words, each with its most likely language and that language's probability."""
        words, marginals = self._marginals(texts)
        columns = [
            words.vocabulary.take(words.codes),
            pa.array(self.languages).take(marginals.argmax(axis=1)),
        ]
        labelled = pa.StructArray.from_arrays(
            [*columns, marginals.max(axis=1)], ["word", "lang", "probability"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, words.lengths().cumsum()).astype(np.int32), labelled
        )

    def _marginals(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        words = _extract_words_with_letters(texts)
        scores = (
            _extract_features(words.vocabulary, self.lexicon)
            .times(self.weights, len(words.vocabulary))
            .T[words.codes]
        )
        scores = (
            scores + (np.diff(words.owners, prepend=-1) != 0)[:, None] * self.priors
        )
        return (
            words,
            forward_backward(scores, words.lengths(), self.transitions).marginals,
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_texts: int = 2000,
    max_bytes: int = 1 << 20,
    min_word_frequency: float = 2e-5,
    seed: int = 42,
) -> LanguageModel | None:
    """Fit a model on documents with a language label and at least one letter. Return None if there are none.

    The lexicon is built from all such documents. It keeps words with a relative frequency of at least
    ``min_word_frequency`` in a language, so it has at most ``1 / min_word_frequency`` words per language.
    CRF weights are fitted on at most ``max_texts`` texts totalling at most ``max_bytes``, sampled evenly across
    languages. Long texts contribute seeded excerpts, so every language is represented regardless of text length.
    Raises ``ValueError`` if the limits are too small to include every language.
    """
    text = F.make_valid_utf8(F.col(text_col)).alias("text")
    labelled = docs.select(text, F.col(lang_col).cast("string").alias("group")).dropna()
    n_languages = docs.select(lang_col).dropna().distinct().count()
    if n_languages > min(max_texts, max_bytes // 4):
        raise ValueError(
            f"The sample is too small to hold a text of each of {n_languages} languages."
        )
    excerpts = labelled.withColumn(
        "text",
        F.explode(_sample_excerpts(max(max_bytes // max(n_languages, 100), 4), seed)),
    )
    candidates = excerpts.where(F.col("text").rlike(r"\p{L}")).select(
        *sampling_columns(), "group"
    )
    text_languages, texts = collect_bounded_sample(
        excerpts, candidates, max_texts, max_bytes
    )
    if not text_languages:
        return None
    languages = sorted(set(text_languages))
    lexicon, n_words = _count_words(labelled, languages, min_word_frequency)
    words = _extract_words_with_letters(texts)
    labels = np.array([languages.index(language) for language in text_languages])[
        words.owners
    ]
    weights, transitions = _fit_crf(words, labels, len(languages), lexicon, seed)
    return LanguageModel(
        languages, lexicon, np.log(n_words / n_words.sum()), weights, transitions
    )


def identify_language(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the full text's dominant language, and ``score``, the expected fraction of words in it.

    Predictions depend only on the text, so nulls in other columns and duplicate rows have no effect. Ties go to
    the language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do all texts
    when ``model`` is None. Empty input gives empty output. Existing columns with these names are overwritten.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    temp_col = unique_column_name("language", docs)
    text = F.make_valid_utf8(F.col(text_col))
    prediction = apply_text_udf(
        model.identify,
        text,
        "lang_pred string, score double",
        PIECE_BUDGET // len(model.languages),
    )
    output_cols = {name: F.col(temp_col)[name] for name in ("lang_pred", "score")}
    return docs.withColumn(temp_col, prediction).withColumns(output_cols).drop(temp_col)


def label_words(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text"
) -> DataFrame:
    """Add a ``words`` array with each lower-cased ``word``, its most likely ``lang`` and that ``probability``.

    Words without letters are skipped. A null text gives an empty array. The column is null if ``model`` is None.
    """
    schema = "array<struct<word: string, lang: string, probability: double>>"
    if model is None:
        return docs.withColumn("words", F.lit(None).cast(schema))
    text = F.make_valid_utf8(F.col(text_col))
    return docs.withColumn(
        "words",
        apply_text_udf(model.label, text, schema, PIECE_BUDGET // len(model.languages)),
    )


def _sample_excerpts(max_bytes: int, seed: int) -> Column:
    """Return an array of ``text`` excerpts of at most ``max_bytes`` each, or the whole text if it fits.

    The first excerpt starts at the first letter, and the rest start at seeded random offsets.
    """
    width, text = max_bytes // 4, F.col("text")

    def sample_excerpt(n_characters: Column, index: Column) -> Column:
        return F.substr(
            text,
            1 + F.pmod(F.xxhash64(F.lit(seed), n_characters, index), n_characters),
            F.lit(width),
        )

    n_excerpts = F.least(
        F.octet_length(text) / max_bytes, F.lit(MAX_EXCERPTS - 1)
    ).cast("int")
    first_excerpt = F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{width - 1}}}+", 0)
    excerpts = F.array_prepend(
        F.transform(F.array_repeat(F.length(text), n_excerpts), sample_excerpt),
        first_excerpt,
    )
    return F.when(F.octet_length(text) > max_bytes, excerpts).otherwise(F.array(text))


def _extract_words_with_letters(texts: pa.Array) -> TokenizedTexts:
    words = split_normalized_words(texts)
    return words.where(pc.match_substring_regex(words.vocabulary, r"\pL"))


def _count_words(
    labelled: DataFrame, languages: list[str], min_frequency: float
) -> tuple[Lexicon, np.ndarray]:
    """Return the lexicon and the total word count for each language."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in np.unique(batch["language"]):
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for chunk_indices in iter_chunk_indices(texts):
                    words = _extract_words_with_letters(texts.take(chunk_indices))
                    n = np.bincount(words.codes, minlength=len(words.vocabulary))
                    columns = [
                        np.full(len(n), language),
                        hash_strings(words.vocabulary).view(np.int64),
                        n,
                    ]
                    yield pa.record_batch(columns, ["language", "word", "n"]).filter(
                        n > 0
                    )

    indexed = labelled.select(
        "text",
        (F.array_position(F.lit(languages), F.col("group")) - 1).alias("language"),
    )
    counts = indexed.where(F.col("language") >= 0).mapInArrow(
        count_partition, "language bigint, word bigint, n bigint"
    )
    counts = materialize(counts.groupBy("language", "word").agg(F.sum("n").alias("n")))
    totals = dict(counts.groupBy("language").sum("n").collect())
    n_words = [totals.get(language, 1) for language in range(len(languages))]
    freq = F.col("n") / F.lit(n_words)[F.col("language")]
    # Words seen once or twice may occur only in the training sample, which would leak labels through the lexicon.
    frequent_words = counts.where((F.col("n") > 2) & (freq >= min_frequency))
    entry = F.xxhash64(
        F.max(F.struct(freq, "language"))["language"],
        F.floor(F.log10(F.max(freq))),
        F.count("*"),
    )
    lexicon = (
        frequent_words.groupBy("word")
        .agg(entry.alias("entry"))
        .toArrow()
        .sort_by("word")
    )
    return Lexicon(lexicon["word"].to_numpy(), lexicon["entry"].to_numpy()), np.array(
        n_words
    )


def _extract_features(vocabulary: pa.Array, lexicon: Lexicon) -> Features:
    """Build hashed lexicon, affix and n-gram features for each word. N-grams are scaled by ``1 / sqrt(length)``."""
    padded = pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
    lengths = pc.binary_length(padded).to_numpy().astype(np.int64)
    ends = lengths.cumsum()
    word_ids = np.arange(len(padded))
    # Read a sliding 8-byte window at each byte offset as a uint64.
    data = padded.buffers()[2].to_pybytes() + bytes(8)
    windows = np.ndarray(lengths.sum(), "<u8", data, strides=1).copy()
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    byte_to_word = np.repeat(word_ids, lengths)
    bytes_left = ends[byte_to_word] - np.arange(len(byte_to_word))

    word_keys = [lexicon.look_up(vocabulary)]
    for size in AFFIX_SIZES:
        affix_sizes = np.minimum(lengths, size)
        word_keys += [
            windows[ends - lengths] & masks[affix_sizes],
            windows[ends - affix_sizes] & masks[affix_sizes],
        ]
    ngrams = [windows & masks[np.minimum(bytes_left, size)] for size in NGRAM_SIZES]
    multipliers = (
        np.random.default_rng(0).integers(
            0, 1 << 64, len(word_keys + ngrams), np.uint64
        )
        | 1
    )
    columns = np.concatenate(
        [
            keys * m >> (64 - FEATURE_BITS)
            for keys, m in zip(word_keys + ngrams, multipliers)
        ]
    )
    values = [
        np.ones(len(padded) * len(word_keys), np.float32),
        *[(lengths**-0.5).astype(np.float32)[byte_to_word]] * len(ngrams),
    ]
    rows = [word_ids] * len(word_keys) + [byte_to_word] * len(ngrams)
    return Features(
        np.concatenate(rows), columns.view(np.int64), np.concatenate(values)
    )


def _fit_crf(
    words: TokenizedTexts,
    labels: np.ndarray,
    n_labels: int,
    lexicon: Lexicon,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by L2-regularized maximum likelihood on shuffled segments."""
    order, lengths = _shuffle_segments(len(labels), np.random.default_rng(seed))
    codes = words.codes[order]
    targets = np.eye(n_labels)[labels[order]]
    next_positions = np.setdiff1d(np.arange(len(codes)), lengths.cumsum() - lengths)
    true_transitions = targets[next_positions - 1].T @ targets[next_positions]
    features = _extract_features(words.vocabulary, lexicon)
    feature_ids, columns = np.unique(features.columns, return_inverse=True)
    by_word = features._replace(columns=columns)
    by_feature = Features(columns, features.rows, features.values)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.hsplit(
            params.reshape(n_labels, -1), [len(feature_ids)]
        )
        scores = by_word.times(weights, len(words.vocabulary)).T[codes]
        posterior = forward_backward(scores, lengths, transitions)
        loss = (
            posterior.log_partition
            - (scores * targets).sum()
            - (transitions * true_transitions).sum()
        )
        errors = [
            np.bincount(codes, residual, len(words.vocabulary))
            for residual in (posterior.marginals - targets).T
        ]
        gradient = np.hstack(
            [
                by_feature.times(errors, len(feature_ids)),
                posterior.transitions - true_transitions,
            ]
        )
        loss = loss + L2_PENALTY / 2 * params @ params
        gradient = gradient.ravel() + L2_PENALTY * params
        return loss / len(codes), gradient / len(codes)

    best_params = minimize(
        objective, n_labels * (len(feature_ids) + n_labels), max_steps=25
    )
    weights = np.zeros((n_labels, 1 << FEATURE_BITS), np.float32)
    weights[:, feature_ids], transitions = np.hsplit(
        best_params.reshape(n_labels, -1), [len(feature_ids)]
    )
    return weights, transitions


def _shuffle_segments(
    n_words: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle random-length word segments into sequences. Return the new word order and the sequence lengths."""
    segment_ids = np.repeat(
        np.arange(n_words), rng.integers(1, MAX_SEGMENT_WORDS + 1, n_words)
    )[:n_words]
    shuffled_ids = rng.permutation(segment_ids[-1] + 1)[segment_ids]
    return np.argsort(shuffled_ids, kind="stable"), np.bincount(
        shuffled_ids // SEGMENTS_PER_SEQUENCE
    )
