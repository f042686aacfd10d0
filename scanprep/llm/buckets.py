"""Build verified similarity edges from MinHash buckets without enumerating all pairs in a bucket.

Each document is first compared with one *pivot*, the most representative member of its largest bucket.
Matching documents form the pivot's *core* and need no pairwise comparison; the rest form its *fringe*.
Each core or fringe is a *cell*. The remaining comparisons in a bucket are between two cells or within a
fringe. They run in size-bounded tiles, each of which emits only a spanning forest of its matches.

Boilerplate shared by many unrelated documents produces a very large fringe. Such oversized cells are
split by an exact prefix filter on rare shingles before tiling.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.bloom import split_by_bloom_filter
from scanprep.llm.components import connected_components, merge_roots
from scanprep.llm.frames import group_size, salted_join
from scanprep.llm.minhash import SHINGLES_PER_BATCH
from scanprep.session import materialize

# Per-document overhead added to the shingle count; limits a tile to a few thousand short documents.
DOCUMENT_WEIGHT = 250
# Tiling replicates a document once per block on the other side. Prefix filtering costs about this many copies.
LARGE_BUCKET_BLOCKS = 8


def with_pivots(unique_docs: DataFrame) -> DataFrame:
    """Return ``doc, pivot, buckets`` for documents that share a bucket, keeping only their shared buckets.

    The pivot is the member with the most bucket collisions, as it best represents a cluster of near-duplicates.
    """
    members = unique_docs.select("doc", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").agg(group_size()).where(F.col("group_size") > 1)
    )
    members, _ = split_by_bloom_filter(
        members, "bucket", shared_buckets.select("bucket")
    )
    collisions = salted_join(
        members, shared_buckets.withColumn("size", F.col("group_size")), "bucket", "doc"
    )
    doc_stats = materialize(
        collisions.groupBy("doc").agg(
            F.sum("size").alias("n_met"),
            F.max_by("bucket", F.struct("size", "bucket")).alias("home"),
            F.collect_set("bucket").alias("buckets"),
        )
    )
    pivot_candidates = doc_stats.select(
        "doc", "n_met", F.col("home").alias("own"), F.explode("buckets").alias("home")
    )
    pivots = pivot_candidates.groupBy("home").agg(
        F.min_by("doc", F.struct(-F.col("n_met"), "doc")).alias("pivot"),
        F.count_if(F.col("own") == F.col("home")).alias("group_size"),
    )
    assigned_pivots = materialize(pivots.where(F.col("group_size") > 0))
    return materialize(
        salted_join(doc_stats, assigned_pivots, "home", "doc").select(
            "doc", "pivot", "buckets"
        )
    )


def find_verified_edges(
    candidates: DataFrame, threshold: Fraction, shingles_per_tile: int
) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect every pair of similar documents sharing a bucket."""
    pivot_counts = candidates.groupBy("pivot").agg(group_size())
    pivots = pivot_counts.join(
        candidates.select(
            F.col("doc").alias("pivot"), F.col("shingles").alias("model")
        ),
        "pivot",
    )
    overlap = F.size(F.array_intersect("shingles", "model")).cast("long")
    is_core = _meets_jaccard_threshold(
        overlap, F.size("shingles").cast("long") + F.size("model"), threshold
    )
    cells = materialize(
        salted_join(candidates, materialize(pivots), "pivot", "doc").select(
            "doc",
            F.struct("pivot", is_core.alias("is_core")).alias("cell"),
            (F.size("shingles") + DOCUMENT_WEIGHT).alias("weight"),
            "buckets",
        )
    )
    pivot_edges = cells.where("cell.is_core").select(
        F.col("doc").alias("a"), F.col("cell.pivot").alias("b")
    )
    members = materialize(_find_pending_comparisons(cells))
    sets = candidates.select("doc", "shingles")
    if members.isEmpty():
        return pivot_edges
    pairs = _count_blocks(members, shingles_per_tile)
    if not pairs.where(F.array_min("n_blocks") > LARGE_BUCKET_BLOCKS).isEmpty():
        # An oversized cell also pairs with many small cells and would be replicated for each, so filter those pairs too.
        sized_members = salted_join(members, pairs, "pair", "doc")
        is_oversized = F.array_max("n_blocks") > LARGE_BUCKET_BLOCKS
        filtered_members = _break_up_crowds(
            sized_members.where(is_oversized), sets, threshold
        )
        members = materialize(
            sized_members.where(~is_oversized)
            .drop("n_blocks")
            .unionByName(filtered_members)
        )
        pairs = _count_blocks(members, shingles_per_tile)
    tiles = _into_tiles(members, pairs, sets)
    tile_edges = tiles.groupBy("tile").applyInArrow(
        lambda tile: _find_edges_in_tile(tile, threshold), "a bigint, b bigint"
    )
    return pivot_edges.union(tile_edges)


def _find_pending_comparisons(cells: DataFrame) -> DataFrame:
    """Return one row per document and ``pair`` of cells that share one of its buckets and still need comparing.

    A member's pivot comes from a bucket at least as large as the current one, and large buckets are rare. A bucket
    therefore has at most ``2 * sqrt(total memberships)`` cells, regardless of its document count.
    """
    members = cells.select(
        "doc", "cell", "weight", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.collect_set("cell").alias("cells"), group_size()
    )
    pending_buckets = materialize(
        buckets.where((F.size("cells") > 1) | ~F.col("cells")[0]["is_core"])
    )
    comparisons = salted_join(members, pending_buckets, "bucket", "doc").withColumn(
        "other", F.explode("cells")
    )
    cell, other = F.col("cell"), F.col("other")
    return (
        comparisons.where((cell != other) | ~cell["is_core"])
        .select(
            "doc",
            "weight",
            F.when(cell["is_core"], cell["pivot"])
            .otherwise(F.col("doc"))
            .alias("node"),
            F.xxhash64(F.least(cell, other), F.greatest(cell, other)).alias("pair"),
            (cell <= other).alias("in_first"),
            (cell >= other).alias("in_second"),
        )
        .distinct()
    )


def _count_blocks(members: DataFrame, shingles_per_tile: int) -> DataFrame:
    """Count the half-tile blocks needed for the first and second cell of each pair."""

    def count_side_blocks(side_col: str) -> Column:
        return F.ceil(
            2 * F.sum(F.col("weight") * F.col(side_col).cast("int")) / shingles_per_tile
        )

    block_counts = F.array(
        count_side_blocks("in_first"), count_side_blocks("in_second")
    )
    return materialize(
        members.groupBy("pair").agg(group_size(), block_counts.alias("n_blocks"))
    )


def _break_up_crowds(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split oversized cell pairs by candidate group and drop members that cannot add an edge.

    Among a core's documents with the same bridge shingles, only the smallest is needed: it matches
    every document that the others match.
    """
    candidate_groups = _assign_candidate_groups(
        materialize(members.select("doc", "node").distinct().join(sets, "doc")),
        threshold,
    )
    grouped_members = members.join(candidate_groups, ["doc", "node"]).withColumn(
        "pair", F.xxhash64("pair", "family")
    )
    representatives = grouped_members.groupBy(
        "pair", "node", "in_first", "in_second", "bridges"
    ).agg(
        F.min_by("doc", F.struct("size", "doc")).alias("doc"),
        (F.min("size") + DOCUMENT_WEIGHT).alias("weight"),
    )
    return representatives.drop("bridges")


def _assign_candidate_groups(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a candidate group (``family``) to each document that may match a document of another node.

    Matching documents always get the same group. A *bridge* is a shingle that occurs in multiple nodes. To
    match, a document must share at least the threshold fraction of its shingles, all of which are bridges. With
    bridges sorted by ascending frequency, the first shared one must therefore fall within a prefix of both lists,
    as in prefix filtering (Chaudhuri et al., 2006). Only prefix bridges connect a group; boilerplate sorts last.
    """
    postings = docs.select(
        "doc",
        "node",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    is_bridge = (F.min("node") < F.max("node")).alias("is_bridge")
    shingle_stats = postings.groupBy("shingle").agg(
        group_size(), F.min("doc").alias("holder"), is_bridge
    )
    bridges = materialize(
        shingle_stats.where("is_bridge").drop("is_bridge")
    ).withColumn("n_uses", F.col("group_size"))
    sorted_bridges = F.sort_array(
        F.collect_set(F.struct("n_uses", "shingle", "holder"))
    ).alias("bridges")
    doc_bridges = (
        salted_join(postings, bridges, "shingle", "doc")
        .groupBy("doc", "node", "size")
        .agg(sorted_bridges)
    )
    max_unmatched = F.expr(
        f"size * {threshold.denominator - threshold.numerator}L div {threshold.denominator}L"
    )
    prefix_length = F.size("bridges") - (F.col("size") - max_unmatched) + 1
    prefix_doc_ids = F.array_distinct(
        F.slice("bridges.holder", 1, prefix_length)
    ).alias("holders")
    candidates = doc_bridges.where(prefix_length > 0).select(
        "doc", "node", "size", F.xxhash64("bridges").alias("bridges"), prefix_doc_ids
    )
    candidates = materialize(candidates)
    edges = candidates.select(F.col("doc").alias("a"), F.explode("holders").alias("b"))
    return candidates.drop("holders").join(
        connected_components(edges).toDF("doc", "family"), "doc"
    )


def _into_tiles(members: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each document to every tile that combines its block with a block of the pair's other cell."""
    side = F.when(F.col("in_first"), 0).otherwise(1)
    n_blocks = F.col("n_blocks")
    paired_members = salted_join(
        members, pairs.where(F.array_min(n_blocks) > 0), "pair", "doc"
    )
    replicated = paired_members.join(sets, "doc").withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks[1 - side] - 1))
    )
    block_ids = F.array(F.pmod(F.xxhash64("doc"), n_blocks[side]), "other")
    ordered_block_ids = F.when(~F.col("in_second"), block_ids).when(
        ~F.col("in_first"), F.reverse(block_ids)
    )
    tile_id = F.xxhash64("pair", ordered_block_ids.otherwise(F.sort_array(block_ids)))
    return replicated.select(tile_id.alias("tile"), "node", "shingles")


def _find_edges_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compute pairwise shingle overlaps by matrix multiplication and return a spanning forest of the similar nodes."""
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    shingles = pc.list_flatten(tile["shingles"]).to_numpy()
    order = np.argsort(shingles)
    shingles = shingles[order]
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    # Only shingles shared by different nodes can produce a new edge.
    bridges = np.unique(
        shingles[1:][
            (shingles[1:] == shingles[:-1]) & (np.diff(node_indices[row_indices]) != 0)
        ]
    )
    is_bridge = np.isin(shingles, bridges)
    row_indices = row_indices[is_bridge]
    col_indices = np.searchsorted(bridges, shingles[is_bridge])
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, len(bridges), SHINGLES_PER_BATCH):
        batch = slice(
            *np.searchsorted(col_indices, [start, start + SHINGLES_PER_BATCH])
        )
        has_shingle = np.zeros(
            (len(sizes), min(SHINGLES_PER_BATCH, len(bridges) - start)), np.float32
        )
        has_shingle[row_indices[batch], col_indices[batch] - start] = 1
        np.add(overlaps, has_shingle @ has_shingle.T, out=overlaps, casting="unsafe")
    roots = np.arange(len(nodes))
    for row, (row_overlaps, size) in enumerate(zip(overlaps, sizes)):
        matches = node_indices[
            _meets_jaccard_threshold(
                row_overlaps.astype(np.int64), size + sizes, threshold
            )
        ]
        roots = merge_roots(roots, matches, np.full_like(matches, node_indices[row]))
    is_merged = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[is_merged], "b": nodes[roots[is_merged]]})


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check whether ``overlap / (size_sum - overlap) >= threshold`` using exact integer arithmetic."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )
