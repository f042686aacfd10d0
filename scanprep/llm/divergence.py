"""Measure term distribution divergence between the sources of each language, using 3D cube partitioning.

The all-pairs comparison forms a source x source x term cube, which is partitioned into cells of two source blocks
and one term block. Each slice of counts is replicated to the cells in its block's row and column. Each cell
computes partial distances between its sources, and these are summed along the term axis.
As a result, no task holds an entire source, language or vocabulary, and no join on term is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions.numbers import widen_count, floor_div
from scanprep.llm.blocks import (
    to_bytes_and_offsets,
    build_normalization_table,
    from_bytes,
    iter_blocks,
    text_or_empty,
)
from scanprep.llm.words import split_words
from scanprep.operators.joins import join_skewed
from scanprep.session import materialize

# Probabilities are fixed-point integers (billionths), so sums are exact regardless of order.
PROBABILITY_SCALE = 1_000_000_000
COUNT_BLOCK_BYTES = 16 << 20

_NORMALIZATION_TABLE = build_normalization_table("")
_TERM_COUNTS_SCHEMA = "lang string, term string, n_docs bigint, n bigint, sources array<string>, counts array<bigint>"
_PARTIAL_DISTANCES_SCHEMA = "lang string, source string, item string, value bigint"


@dataclass(frozen=True)
class AuditConfig:
    """Audit settings. ``min_docs`` is the minimum document frequency per language; ``smoothing`` is added to each term count.

    ``sources_per_block`` is the approximate source block size and ``terms_per_block`` the approximate maximum term
    block size. They bound memory per cell and do not affect the results.
    """

    min_docs: int = 30
    smoothing: int = 5
    top_terms: int = 50
    sources_per_block: int = 64
    terms_per_block: int = 4096


def audit_sources(
    docs: DataFrame,
    config: AuditConfig = AuditConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` rows for each language and source.

    Rows in part ``pair`` give the L1 distance between term distributions for every other source in the language. Rows
    in part ``term`` give the ``top_terms`` terms in the source whose probability most exceeds the language-wide one.
    Ranks start at 1 and are ordered by descending value, with ties broken by ascending item.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased; texts are never truncated.
    A null text, language or source is treated as an empty string, and duplicate rows are all counted. A source
    with no terms has a uniform distribution, and a language with no terms has distances of 0. Empty input returns
    no rows. No other columns are read.
    """
    counts = materialize(
        count_terms(docs, config.min_docs, text_col, lang_col, source_col)
    )
    group = F.struct(
        text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source")
    )
    groups = _compute_group_totals(docs.select(group.alias("group")).distinct(), counts)
    probs = join_skewed(counts, groups, "group").withColumn(
        "share", _smoothed_probability(F.col("n"), "group_total", config)
    )

    excess = F.col("share") - _smoothed_probability(
        F.col("n_in_lang"), "lang_total", config
    )
    overrepresented = probs.select(
        "group.*", F.col("term").alias("item"), excess.alias("value")
    ).where(F.col("value") > 0)
    top_terms = _rank_values(overrepresented, "term").where(
        F.col("rank") <= config.top_terms
    )
    return _rank_values(
        _compute_pairwise_distances(probs, groups, config), "pair"
    ).union(top_terms)


def count_terms(
    docs: DataFrame,
    min_docs: int,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Count each ``term`` per (language, source) ``group``, keeping terms in at least ``min_docs`` of the language's documents.

    ``n`` is the group count and ``n_in_lang`` the language count; ``is_first`` flags one row per language and term.
    Tasks pre-aggregate blocks of texts and the only shuffle is by term, so a large source does not cause skew.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.to_struct_array() for batch in batches)
        return map(
            _count_block_terms,
            iter_blocks(
                rows,
                COUNT_BLOCK_BYTES,
                lambda block: pc.binary_length(block.field("text")),
            ),
        )

    input_cols = {"text": text_col, "lang": lang_col, "source": source_col}
    texts = docs.select(
        *(text_or_empty(column).alias(name) for name, column in input_cols.items())
    )
    term_window = Window.partitionBy("lang", "term")
    lang_aggs = {
        "n_docs": F.sum("n_docs"),
        "n_in_lang": F.sum("n"),
        "first_source": F.min(F.col("sources")[0]),
    }
    counts = texts.mapInArrow(count_partition, _TERM_COUNTS_SCHEMA).withColumns(
        {name: agg.over(term_window) for name, agg in lang_aggs.items()}
    )
    by_source = F.inline(F.arrays_zip("sources", "counts")).alias("source", "uses")
    frequent_terms = counts.where(F.col("n_docs") >= min_docs).select("*", by_source)
    is_first = (F.col("source") == F.col("first_source")).alias("is_first")
    totals = frequent_terms.groupBy(
        "lang", "term", "source", "n_in_lang", is_first
    ).agg(F.sum("uses").alias("n"))
    return totals.select(
        F.struct("lang", "source").alias("group"), "term", "n", "n_in_lang", "is_first"
    )


def _count_block_terms(block: pa.StructArray) -> pa.RecordBatch:
    """Return one row per language and term in the block, with per-source occurrence counts."""
    data, offsets = to_bytes_and_offsets(block.field("text"))
    words = split_words(
        from_bytes(data.translate(_NORMALIZATION_TABLE), offsets, pa.large_string())
    )
    langs, sources = (
        block.field(name).dictionary_encode() for name in ("lang", "source")
    )
    # Number the documents by language and source, so a single sort makes every aggregation group contiguous.
    doc_order = np.lexsort((sources.indices.to_numpy(), langs.indices.to_numpy()))
    term_doc_keys, counts = np.unique(
        words.codes.astype(np.int64) << 32 | doc_order.argsort()[words.owners],
        return_counts=True,
    )
    terms = term_doc_keys >> 32
    rows = doc_order[term_doc_keys & 0xFFFFFFFF]
    is_term_start = _run_start_mask(terms) | _run_start_mask(
        langs.indices.to_numpy()[rows]
    )
    source_starts = np.flatnonzero(
        is_term_start | _run_start_mask(sources.indices.to_numpy()[rows])
    )
    term_starts = np.flatnonzero(is_term_start)
    list_offsets = np.append(
        np.flatnonzero(is_term_start[source_starts]), len(source_starts)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "lang": block.field("lang").take(rows[term_starts]),
            "term": words.vocabulary.take(terms[term_starts]).cast(pa.string()),
            "n_docs": np.diff(term_starts, append=len(term_doc_keys)),
            "n": np.add.reduceat(counts, term_starts),
            "sources": pa.ListArray.from_arrays(
                list_offsets, block.field("source").take(rows[source_starts])
            ),
            "counts": pa.ListArray.from_arrays(
                list_offsets, np.add.reduceat(counts, source_starts)
            ),
        }
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) != 0


def _compute_group_totals(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's ``group_total`` and its language's token, term and source counts, including groups with no terms."""
    padded_counts = counts.select("group", "n", "is_first").union(
        groups.select("group", F.lit(0), F.lit(False))
    )
    group_totals = padded_counts.groupBy("group").agg(
        F.sum("n").alias("group_total"), F.count_if("is_first").alias("n_first")
    )
    group_totals = materialize(group_totals.withColumn("lang", F.col("group.lang")))
    lang_totals = group_totals.groupBy("lang").agg(
        F.sum("group_total").alias("lang_total"),
        F.sum("n_first").alias("n_terms"),
        F.count("*").alias("n_sources"),
    )
    return materialize(
        join_skewed(group_totals, materialize(lang_totals), "lang").drop(
            "lang", "n_first"
        )
    )


def _smoothed_probability(count: Column, total_col: str, config: AuditConfig) -> Column:
    """Return a term's smoothed fixed-point probability, plus one unit so it is never 0."""
    smoothed_total = F.greatest(
        F.col(total_col) + config.smoothing * F.col("n_terms"), F.lit(1)
    )
    return 1 + floor_div(
        widen_count(count + config.smoothing) * PROBABILITY_SCALE, smoothed_total
    )


def _compute_pairwise_distances(
    probs: DataFrame, groups: DataFrame, config: AuditConfig
) -> DataFrame:
    """Return every pair of sources within a language, in both directions, with their distance as ``value``."""
    n_source_blocks = F.ceil(F.col("n_sources") / config.sources_per_block)
    n_term_blocks = F.greatest(
        F.ceil(F.col("n_terms") / config.terms_per_block), F.lit(1)
    )
    observed = probs.withColumn("term_block", F.pmod(F.xxhash64("term"), n_term_blocks))
    # A null-term sentinel row gives each of a source's cells the default probability for terms unseen in that source.
    default_cols = {
        "term": F.lit(None).cast("string"),
        "share": _smoothed_probability(F.lit(0), "group_total", config),
    }
    defaults = groups.withColumns(default_cols).withColumn(
        "term_block", F.explode(F.sequence(F.lit(0), n_term_blocks - 1))
    )
    slices = observed.select(defaults.columns).union(defaults)
    slices = slices.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), n_source_blocks - 1))
    )
    source_block = F.pmod(F.xxhash64("group.source"), n_source_blocks)
    other_block = F.col("other_block")
    block_pair = F.least(source_block, other_block).alias("low_block"), F.greatest(
        source_block, other_block
    ).alias("high_block")
    replicas = slices.select(
        "group.*",
        *block_pair,
        "term_block",
        source_block.alias("block"),
        "term",
        "share",
        "n_terms",
    )

    cells = replicas.groupBy("lang", "low_block", "high_block", "term_block")
    partial_distances = cells.applyInArrow(
        _compute_partial_distances, _PARTIAL_DISTANCES_SCHEMA
    )
    distances = partial_distances.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )
    symmetric_pairs = F.stack(F.lit(2), "source", "item", "item", "source").alias(
        "source", "item"
    )
    return distances.select("lang", symmetric_pairs, "value")


def _compute_partial_distances(cell: pa.Table) -> pa.Table:
    """Compute the cell's contribution to the distance between each pair of its sources.

    The first term block adds a baseline that treats the entire vocabulary as unseen in both sources. Each block then
    adds a correction for its observed terms, so terms unseen in all of the cell's sources need no rows.
    """
    defaults = cell.filter(cell["term"].is_null()).sort_by("source")
    observed = cell.drop_null()
    sources = defaults["source"].combine_chunks()
    default_probs = defaults["share"].to_numpy()
    blocks = defaults["block"].to_numpy()
    terms = observed["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(default_probs[:, None], len(terms.dictionary), axis=1)
    probs[
        pc.index_in(observed["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = observed["share"].to_numpy()

    first_row = cell.slice(0, 1).to_pylist()[0]
    n_unseen = (first_row["n_terms"] if first_row["term_block"] == 0 else 0) - len(
        terms.dictionary
    )
    pair_mask = np.triu(
        (blocks[:, None] != blocks)
        | (first_row["low_block"] == first_row["high_block"]),
        1,
    )
    partial_distances = [
        np.abs(probs[others] - probs[row]).sum(axis=1)
        + n_unseen * np.abs(default_probs[others] - default_probs[row])
        for row, others in enumerate(pair_mask)
    ]
    rows, columns = pair_mask.nonzero()
    pairs = {
        "lang": defaults["lang"].take(rows),
        "source": sources.take(rows),
        "item": sources.take(columns),
    }
    return pa.table(pairs | {"value": np.concatenate(partial_distances)})


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    )
    return df.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
