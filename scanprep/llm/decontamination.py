"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its shingles that occur in the document. MinHash
estimates similarity rather than containment, but given both set sizes, a containment implies a Jaccard
similarity. Items are therefore partitioned by size, and a document probes each partition with bands tuned to
that similarity, as in LSH Ensemble (Zhu et al., 2016). Every candidate is verified against the exact shingles.

For long documents that similarity would be tiny, so each document is first reduced to its *trace*: the
shingles that pass a Bloom filter built from the benchmark. This preserves containment, and most traces are empty.
Traces are then referenced by digest, so the cost of a page that quotes the whole benchmark stays linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.bloom import (
    HASH_BIT_OFFSETS,
    build_filter_words,
    split_by_bloom_filter,
)
from scanprep.llm.frames import (
    join_results,
    document_key,
    group_size,
    salted_join,
    unique_column_name,
)
from scanprep.llm.words import (
    split_normalized_words,
    to_hash_list_array,
    apply_text_udf,
    mix_hashes,
    shingle_sets,
)
from scanprep.operators.joins import fits_broadcast, join_skewed
from scanprep.session import materialize

ROWS_PER_BAND = (4, 2, 1)
# Caps the Bloom filter at 32 MiB; a larger benchmark only raises the false positive rate.
MAX_FILTER_WORDS = 1 << 22

HashFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ContainmentSearch:
    """Containment search parameters. ``max_miss`` bounds the false negative rate for a leak at ``threshold``."""

    threshold: float = 0.5
    shingle_words: int = 5
    n_hashes: int = 256
    max_miss: float = 1e-6

    def bands(self, trace_size: int, min_item_size: int) -> tuple[int, int] | None:
        """Return a partition's most selective ``(rows, bands)`` meeting ``max_miss``, or None if none fits the signature."""
        min_overlap = self.threshold * min_item_size
        similarity = min(min_overlap / (trace_size + min_item_size - min_overlap), 0.99)
        for rows_per_band in ROWS_PER_BAND:
            n_bands = math.ceil(
                math.log(self.max_miss) / math.log1p(-(similarity**rows_per_band))
            )
            if rows_per_band * n_bands <= self.n_hashes:
                return rows_per_band, n_bands
        return None

    def index_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return an item's LSH bucket keys within its size partition, for every band size."""
        signature = self._signature(shingles)
        partition = len(shingles).bit_length()
        return np.unique(
            np.concatenate(
                [
                    _band_keys(signature, rows_per_band, partition)
                    for rows_per_band in ROWS_PER_BAND
                ]
            )
        )

    def probe_keys(self, trace: np.ndarray, smallest_items: list[int]) -> np.ndarray:
        """Return the LSH bucket keys to probe for a trace, given the minimum item size of each partition.

        If the trace is too large for any band configuration, all of its shingles are used as MinHash values,
        so it collides with any item that has at least one MinHash value in the trace.
        """
        signature = self._signature(trace)
        keys = [np.empty(0, np.uint64)]
        for min_item_size in smallest_items:
            if len(trace) / min_item_size >= self.threshold:
                rows_per_band, n_bands = self.bands(len(trace), min_item_size) or (
                    1,
                    None,
                )
                minhashes = (
                    trace if n_bands is None else signature[: rows_per_band * n_bands]
                )
                keys.append(
                    _band_keys(minhashes, rows_per_band, min_item_size.bit_length())
                )
        return np.unique(np.concatenate(keys))

    def _signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the shingle with the lowest hash under each hash function."""
        seeds = mix_hashes(np.arange(1, self.n_hashes + 1, dtype=np.uint64))
        seed_batches = np.array_split(
            seeds, min(self.n_hashes, 1 + len(shingles) // 1024)
        )
        return shingles[
            np.concatenate(
                [
                    mix_hashes(batch[:, None] ^ shingles).argmin(axis=1)
                    for batch in seed_batches
                ]
            )
        ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return one row per document and benchmark item it contains: document ``key``, ``item_id`` and ``containment``.

    ``benchmark`` must have ``item_id`` and ``text``; ``key.id`` is the document id. Matching ignores case and
    punctuation around words, and an item's shingles may occur anywhere in a text of any length. An item shorter
    than a shingle is treated as one shorter shingle and matches wherever its words are consecutive, so exclude
    trivial items such as "Yes". Null and blank texts never match, null ids are reported like any other id,
    duplicate rows in either input count once, and empty input yields no leaks.
    """
    doc_digests, leaks = _search_leaks(docs, benchmark, id_col, text_col, search)
    return salted_join(doc_digests, leaks, "digest", "key").select(
        "key", "item_id", "containment"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **search_kwargs,
) -> DataFrame:
    """Annotate every row with ``find_leaks`` results: ``contaminated``, ``n_items``, ``item_id`` and ``containment``.

    The last two describe the item with the highest containment, with ties broken by lowest id; clean documents
    get null and 0. Existing columns with these names are replaced.
    """
    doc_digests, leaks = _search_leaks(
        docs, benchmark, id_col, text_col, **search_kwargs
    )
    summaries = leaks.groupBy("digest", "group_size").agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
        F.max("containment").alias("containment"),
    )
    doc_results = salted_join(
        doc_digests, materialize(summaries), "digest", "key"
    ).drop("digest")
    defaults = {"contaminated": False, "n_items": 0, "containment": 0.0}
    flagged = join_results(docs, document_key(id_col, text_col), doc_results)
    return flagged.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **search_kwargs,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a benchmark item, leaving the columns unchanged."""
    key_col = unique_column_name("key", docs)
    doc_digests, leaks = _search_leaks(
        docs, benchmark, id_col, text_col, **search_kwargs
    )
    contaminated_docs = salted_join(
        doc_digests,
        materialize(leaks.select("digest", "group_size").distinct()),
        "digest",
        "key",
    )
    contaminated_keys = materialize(
        contaminated_docs.select(F.col("key").alias(key_col))
    )
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    if fits_broadcast(contaminated_keys):
        return keyed_docs.join(
            F.broadcast(contaminated_keys), key_col, "left_anti"
        ).drop(key_col)
    candidates, clean_docs = split_by_bloom_filter(
        keyed_docs, key_col, contaminated_keys
    )
    return clean_docs.drop(key_col).union(
        candidates.join(contaminated_keys, key_col, "left_anti").drop(key_col)
    )


def _search_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    search: ContainmentSearch = ContainmentSearch(),
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate document's ``key`` and trace ``digest``, and the materialized leaks per digest."""
    items = benchmark.select(
        "item_id", _item_shingles("text", search).alias("own")
    ).select("item_id", "own.*")
    items = materialize(
        items.distinct().withColumn("item", F.monotonically_increasing_id())
    )
    items = items.withColumn("n_shingles", F.size("shingles")).where(
        F.col("n_shingles") > 0
    )
    items_by_size = items.groupBy(F.length(F.bin("n_shingles")))
    partitions = items_by_size.agg(
        F.min("n_shingles"), F.collect_set("n_words")
    ).collect()
    smallest_items = [min_item_size for _, min_item_size, _ in partitions]
    shingle_lengths = {
        search.shingle_words,
        *(
            length
            for *_, partition_lengths in partitions
            for length in partition_lengths
        ),
    }

    trace = _document_shingles(text_col, shingle_lengths, _build_bloom_filter(items))
    traces = materialize(
        docs.select(document_key(id_col, text_col).alias("key"), trace.alias("trace"))
    )
    traces = traces.where(
        F.size("trace") / min(smallest_items, default=math.inf) >= search.threshold
    )
    # Documents that quote the same items share a trace, so deduplicate to search each trace once.
    digest = F.struct(F.xxhash64("trace"), F.xxhash64(F.lit(1), "trace")).alias(
        "digest"
    )
    distinct_traces = materialize(
        traces.groupBy("trace").agg(group_size()).select("*", digest)
    )

    index = materialize(
        items.select("item", _explode_buckets(search.index_keys, "shingles"))
    )
    probe_keys = partial(search.probe_keys, smallest_items=smallest_items)
    probes = materialize(
        distinct_traces.select(
            "digest", "group_size", _explode_buckets(probe_keys, "trace")
        )
    )
    candidates = materialize(
        join_skewed(probes, index, "bucket").drop("bucket").distinct()
    )
    candidate_shingles = join_skewed(candidates, items, "item").withColumn(
        "shingle", F.explode("shingles")
    )
    trace_shingles = distinct_traces.select(
        "digest", F.explode("trace").alias("shingle")
    ).hint("merge")
    matched_shingles = candidate_shingles.join(
        trace_shingles, ["digest", "shingle"], "left_semi"
    )
    overlaps = matched_shingles.groupBy(
        "digest", "group_size", "item_id", "item", "n_shingles"
    ).count()
    max_containment = F.max(F.col("count") / F.col("n_shingles")).alias("containment")
    leaks = (
        overlaps.groupBy("digest", "group_size", "item_id")
        .agg(max_containment)
        .where(F.col("containment") >= search.threshold)
    )
    return traces.select("key", digest).distinct(), materialize(leaks)


def _item_shingles(text_col: str, search: ContainmentSearch) -> Column:
    """Return a struct of an item's ``shingles`` and ``n_words``, the number of words per shingle."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        lengths = words.lengths().clip(1, search.shingle_words)
        shingles_by_length = {
            length: shingle_sets(words, length) for length in set(lengths.tolist())
        }
        shingles = to_hash_list_array(
            [
                shingles_by_length[length][row]
                for row, length in enumerate(lengths.tolist())
            ]
        )
        return pa.StructArray.from_arrays([shingles, lengths], ["shingles", "n_words"])

    return apply_text_udf(
        compute_shingles,
        F.make_valid_utf8(F.col(text_col)),
        "shingles array<bigint>, n_words bigint",
    )


def _document_shingles(
    text_col: str, lengths: set[int], predicate: HashFunction
) -> Column:
    """Return a document's shingles of all the given lengths, filtered by ``predicate``."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        return to_hash_list_array(
            [
                *map(
                    np.concatenate,
                    zip(*(shingle_sets(words, n, predicate) for n in sorted(lengths))),
                )
            ]
        )

    return apply_text_udf(
        compute_shingles, F.make_valid_utf8(F.col(text_col)), "array<bigint>"
    )


def _build_bloom_filter(items: DataFrame) -> HashFunction:
    """Broadcast a Bloom filter of the items' shingles and return its membership test."""
    shingles = items.select(F.explode("shingles").alias("shingle"))
    n_words = min(2 << shingles.count().bit_length(), MAX_FILTER_WORDS)
    nonzero_words = build_filter_words(shingles, F.col("shingle"), n_words).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    bloom = items.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        word = bloom.value[hashes & (n_words - 1)]
        return (
            np.bitwise_and.reduce(
                [word >> (hashes >> offset & 63) for offset in HASH_BIT_OFFSETS]
            )
            & 1
            == 1
        )

    return might_contain


def _explode_buckets(key_fn: HashFunction, shingles_col: str) -> Column:
    """Explode a shingle set into one row per bucket key returned by ``key_fn``."""

    def compute_keys(sets: pa.Array) -> pa.Array:
        return to_hash_list_array(
            [key_fn(shingles.values.to_numpy().view(np.uint64)) for shingles in sets]
        )

    return F.explode(F.arrow_udf(compute_keys, "array<bigint>")(shingles_col)).alias(
        "bucket"
    )


def _band_keys(minhashes: np.ndarray, rows_per_band: int, partition: int) -> np.ndarray:
    """Hash each band to a bucket key.

    The key omits the band index: the MinHash values are the shingles themselves, so any band with the
    same values is an equally good candidate.
    """
    n_bands = len(minhashes) // rows_per_band
    keys = np.full(n_bands, partition, np.uint64)
    for row in minhashes[: n_bands * rows_per_band].reshape(n_bands, rows_per_band).T:
        keys = mix_hashes(keys + row)
    return keys
