"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The rest share a bucket if their signatures
match on a band (``minhash``). Candidates are verified against their full shingle sets (``buckets``), and the
verified edges are grouped into connected components (``components``).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.llm.bloom import split_by_bloom_filter
from scanprep.llm.buckets import find_verified_edges, with_pivots
from scanprep.llm.components import connected_components
from scanprep.llm.frames import (
    document_key,
    group_size,
    salted_join,
    unique_column_name,
    with_group_aggregates,
)
from scanprep.llm.minhash import CirculantMinHash
from scanprep.llm.words import (
    to_hash_list_array,
    apply_text_udf,
    shingle_sets,
    split_words,
)
from scanprep.operators.joins import join_skewed
from scanprep.session import materialize


@dataclass(frozen=True)
class DuplicateSearch:
    """Settings for similarity, candidate generation and the number of shingles a task compares at once."""

    threshold: float = 0.75
    shingle_words: int = 5
    minhash: CirculantMinHash = CirculantMinHash()
    shingles_per_tile: int = 500_000

    def sets_of(self, texts: pa.Array) -> list[np.ndarray]:
        return shingle_sets(split_words(pc.ascii_lower(texts)), self.shingle_words)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the 64-bit hashes
    of its distinct shingles, or by a single shingle if it has too few words. Documents are linked if the Jaccard
    similarity of their full sets is at least ``threshold``, one of the ``settings`` passed to ``DuplicateSearch``.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    Null or blank texts have an empty set and are never linked. Rows with a null id are also never linked; they
    get a null component and are kept. Ids may be numeric or strings. Rows sharing an id are all returned and
    are linked only by their texts. Texts are never truncated, and empty input produces empty output.
    """
    rows = _with_canonical_keys(docs, id_col, text_col, DuplicateSearch(**settings))
    doc_id = F.col("key.id")
    component_id = F.col("leader.id")
    is_canonical = doc_id.eqNullSafe(component_id).alias("kept")
    return rows.select(
        doc_id.alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """Keep the full row with the smallest id in each ``near_duplicates`` component, breaking ties by hash.

    Rows with the same id and text are deduplicated. Unrelated texts sharing an id are all retained, as are rows
    with a null id. Rows that a Bloom filter rules out as duplicates skip the final join and its shuffle.
    """
    rows = _with_canonical_keys(
        docs, id_col, text_col, DuplicateSearch(**settings)
    ).where(F.isnotnull("key.id"))
    key_col = unique_column_name("key", docs)
    rank_col = unique_column_name("rank", docs)
    is_duplicate = F.col("key") != F.col("leader")
    is_repeated_key = F.col("group_size") > 1
    duplicates = materialize(
        rows.groupBy("key", "leader")
        .agg(group_size())
        .where(is_duplicate | is_repeated_key)
    )
    keyed_docs = docs.where(F.isnotnull(id_col)).withColumn(
        key_col, document_key(id_col, text_col)
    )
    candidates, unique_docs = split_by_bloom_filter(
        keyed_docs, key_col, duplicates.select("key")
    )
    if not duplicates.where(is_repeated_key).isEmpty():
        # Spark also applies this window group limit before the shuffle, so each task emits one row per key.
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(F.xxhash64(F.to_json(F.struct("*"))))
        )
        candidates = (
            candidates.withColumn(rank_col, row_number)
            .where(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    dup_key_col = unique_column_name("copy", keyed_docs)
    dup_keys = duplicates.where(is_duplicate).select(F.col("key").alias(dup_key_col))
    deduped = unique_docs.union(
        candidates.join(dup_keys, F.col(key_col) == F.col(dup_key_col), "left_anti")
    ).drop(key_col)
    return deduped.union(docs.where(F.isnull(id_col)))


def _with_canonical_keys(
    docs: DataFrame, id_col: str, text_col: str, config: DuplicateSearch
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and canonical key (``leader``), the smallest in its component.

    Each distinct shingle set is processed once under a surrogate id, so neither duplicate rows nor heavily
    shared ids multiply the work.
    """
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, config))
    can_link = F.isnotnull("key.id") & (F.col("n_shingles") > 0)
    dedup_aggs = [
        F.min("key").alias("key"),
        F.first("buckets").alias("buckets"),
        group_size(),
    ]
    distinct_sets = sketches.where(can_link).groupBy("digest").agg(*dedup_aggs)
    distinct_sets = materialize(
        distinct_sets.withColumn("doc", F.monotonically_increasing_id())
    )

    candidate_keys = materialize(
        with_pivots(distinct_sets).join(distinct_sets.select("doc", "key"), "doc")
    )
    bloom_matches, _ = split_by_bloom_filter(texts, "key", candidate_keys.select("key"))
    candidate_texts = join_skewed(
        bloom_matches, candidate_keys, "key", left_keys=sketches
    ).dropDuplicates(["key"])
    shingles = apply_text_udf(
        lambda batch: to_hash_list_array(config.sets_of(batch)), "text", "array<bigint>"
    )
    candidates = materialize(
        candidate_texts.withColumn("shingles", shingles).drop("key", "text")
    )
    edges = find_verified_edges(
        candidates, Fraction(str(config.threshold)), config.shingles_per_tile
    )

    members = (
        connected_components(edges)
        .toDF("doc", "component")
        .join(candidate_keys.select("doc", "key"), "doc")
    )
    canonical = with_group_aggregates(
        members, "component", "doc", F.min("key").alias("leader")
    ).select("doc", "leader")
    lookup = distinct_sets.join(canonical, "doc", "left")
    lookup = materialize(
        lookup.select(
            "digest", "group_size", F.coalesce("leader", "key").alias("leader")
        )
    )
    linked = salted_join(
        sketches.where(can_link),
        lookup,
        "digest",
        F.struct("key", F.spark_partition_id()),
    )
    all_rows = linked.unionByName(
        sketches.where(~can_link).withColumn("leader", F.col("key"))
    )
    return all_rows.select("key", "n_shingles", "leader")


def _compute_sketches(texts: DataFrame, config: DuplicateSearch) -> DataFrame:
    """Replace each ``text`` with the size, ``digest`` and MinHash ``buckets`` of its shingle set."""
    minhash = config.minhash
    permutations = texts.sparkSession.sparkContext.broadcast(minhash.permutations())

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = config.sets_of(batch)
        sizes = pa.array(map(len, sets), pa.int64())
        digests = pa.array(
            (xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets),
            pa.binary(),
        )
        buckets = to_hash_list_array(
            minhash.buckets(minhash.signatures(sets, permutations.value))
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, buckets], ["n_shingles", "digest", "buckets"]
        )

    sketch = apply_text_udf(
        sketch_batch, "text", "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    return texts.select("key", F.inline(F.array(sketch)))
