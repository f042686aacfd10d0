"""Find near-duplicate embeddings with a subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``c`` lie within squared distance ``2 - 2c``. When their dimensions
are split into blocks, at least one block contributes no more than its proportional share of that distance. A range
join per block with that threshold therefore finds every matching pair, which is then verified with the exact
cosine similarity. A random rotation is applied first to balance variance across blocks.

Each block's subspace is partitioned into cells. A vector is assigned to a home cell and replicated to the
higher-numbered cells in range. Oversized cells are split into tiles. A pair is counted only in the first block
that finds it, so tiles return edge counts and spanning edges, and candidate pairs are never shuffled.

High-dimensional vectors use wider blocks, which yield far fewer false positives. Every cell boundary would be in
range for them, so they all share a single cell, and each of its tiles processes all blocks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.components import connected_components, merge_roots
from scanprep.llm.frames import group_size, salted_join, with_group_aggregates
from scanprep.session import materialize, shuffle_partitions

# Rotated unit vectors are quantized at this scale. Squared distances are then integers, exact even in float32,
# so all tasks agree on which block finds a pair first. The distance thresholds allow for quantization error.
QUANTIZATION_SCALE = 1024
MAX_BLOCKS = 8
ALL_BLOCKS = -1
# Cell boundaries are medians of a sample, which affects only how balanced the cells are.
MAX_CELL_DEPTH = 12
SAMPLE_PER_CELL = 16
MIN_SAMPLE = 512
POINTS_PER_LEAF = 256
PROBES_PER_BATCH = 4096
VALUES_PER_BATCH = 1 << 19


def find_embedding_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.9,
    block_dims: int = 8,
    values_per_cell: int = 1 << 21,
    seed: int = 42,
) -> DataFrame:
    """Return one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    Two rows match if and only if their double-precision cosine similarity is at least ``min_cosine``. ``n_links``
    counts the other rows that match directly. ``component_id`` is the smallest id in the connected component, and
    that vector is marked ``kept``. The remaining parameters affect only performance.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing, and vectors of
    different lengths never match. A row with a null id matches nothing, gets a null component and is kept.
    Rows with duplicate ids are all returned and count as separate neighbors, but share a component.
    Empty input returns no rows.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = F.coalesce(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    distinct = (
        rows.where(is_valid)
        .groupBy("vector")
        .agg(F.min("id").alias("node"), group_size())
    )
    points = materialize(
        distinct.withColumns(
            {
                "point": F.monotonically_increasing_id(),
                "grid": _rotate_and_quantize(seed),
            }
        )
    )

    placed = points.select(
        "*", F.inline(_assign_cells(points, min_cosine, block_dims, values_per_cell))
    )
    tiles = _into_tiles(placed, values_per_cell).repartition(
        shuffle_partitions(rows.sparkSession), "tile"
    )
    tile_edges = tiles.groupBy("tile").applyInArrow(
        lambda tile: _find_edges_in_tile(tile, min_cosine, block_dims),
        "point bigint, n_links bigint, a bigint, b bigint",
    )
    edges = materialize(tile_edges)
    neighbor_counts = edges.groupBy("point").agg(F.sum("n_links").alias("n_partners"))
    # Join rows back to their points on a 128-bit hash to avoid shuffling the vectors again.
    digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(seed), "vector")).alias(
        "digest"
    )
    vector_groups = points.select(digest, "point", "node", "group_size").join(
        neighbor_counts, "point", "left"
    )
    vector_groups = vector_groups.join(
        connected_components(edges), "node", "left"
    ).select(
        "digest",
        "group_size",
        (F.coalesce("n_partners", F.lit(0)) + F.col("group_size") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    invalid_rows = rows.where(~is_valid).select(
        "id", F.lit(0).alias("n_links"), F.col("id").alias("component_id")
    )
    valid_rows = salted_join(
        rows.where(is_valid).select("id", digest),
        materialize(vector_groups),
        "digest",
        "id",
    )
    all_rows = valid_rows.drop("digest").unionByName(invalid_rows)
    is_canonical = F.col("id").eqNullSafe(F.col("component_id"))
    return all_rows.select(
        F.col("id").alias(id_col), "n_links", "component_id", is_canonical.alias("kept")
    )


def _rotate_and_quantize(seed: int) -> Column:
    """Normalize each vector, rotate it with random sign flips and Hartley transforms, and quantize it."""

    def rotate(vectors: pa.Array) -> pa.Array:
        quantized = [None] * len(vectors)
        for rows, matrix in _batch_by_length(vectors):
            matrix = _rescale_vectors(matrix)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            for signs in np.random.default_rng(seed).choice(
                [-1.0, 1.0], (2, matrix.shape[1])
            ):
                spectrum = np.fft.fft(matrix * signs, norm="ortho")
                matrix = spectrum.real - spectrum.imag
            for row, vector in zip(
                rows, np.rint(matrix * QUANTIZATION_SCALE).astype(np.int16)
            ):
                quantized[row] = vector
        return pa.array(quantized, pa.list_(pa.int16()))

    return F.arrow_udf(rotate, "array<smallint>")("vector")


def _split_dimensions(
    n_dims: int, min_cosine: float, block_dims: int
) -> list[tuple[slice, int]]:
    """Return each block's dimension slice and its share of the maximum squared quantized distance for a match."""
    radius = QUANTIZATION_SCALE * math.sqrt(2 - 2 * min_cosine) + math.sqrt(n_dims) + 1
    width = max(block_dims, math.ceil(n_dims / MAX_BLOCKS))
    spans = [
        slice(start, min(start + width, n_dims)) for start in range(0, n_dims, width)
    ]
    return [
        (span, math.ceil(radius**2 * (span.stop - span.start) / n_dims))
        for span in spans
    ]


def _assign_cells(
    points: DataFrame, min_cosine: float, block_dims: int, values_per_cell: int
) -> Column:
    """For every block, assign each point to its home cell and to the higher-numbered cells in range."""
    points = points.where(F.size("grid") <= MAX_BLOCKS * block_dims)
    n_values = points.agg(F.sum(F.size("grid"))).first()[0] or 1
    depth = min(
        (math.ceil(n_values / values_per_cell) - 1).bit_length(), MAX_CELL_DEPTH
    )
    samples_by_length = defaultdict(list)
    if depth:
        sampled = (
            points.select("grid")
            .orderBy(F.xxhash64("grid"))
            .limit(max(SAMPLE_PER_CELL << depth, MIN_SAMPLE))
        )
        for _, matrix in _batch_by_length(sampled.toArrow()["grid"].combine_chunks()):
            samples_by_length[matrix.shape[1]].append(matrix)
    splits = {
        (n_dims, block): _compute_median_splits(
            np.concatenate([batch[:, span] for batch in batches]), depth
        )
        for n_dims, batches in samples_by_length.items()
        for block, (span, _) in enumerate(
            _split_dimensions(n_dims, min_cosine, block_dims)
        )
    }

    def assign_batch(quantized: pa.Array) -> pa.Array:
        results = []
        for rows, matrix in _batch_by_length(quantized):
            if matrix.shape[1] > MAX_BLOCKS * block_dims:
                results.append(np.stack(np.broadcast_arrays(rows, ALL_BLOCKS, 0, True)))
                continue
            for block, (span, max_sq_dist) in enumerate(
                _split_dimensions(matrix.shape[1], min_cosine, block_dims)
            ):
                point_idx, cells = _find_cells_in_range(
                    matrix[:, span],
                    splits.get((matrix.shape[1], block), []),
                    max_sq_dist,
                )
                assignments = np.stack(
                    [
                        rows[point_idx],
                        np.full_like(point_idx, block),
                        cells,
                        cells == cells[point_idx],
                    ]
                )
                results.append(assignments[:, cells >= cells[point_idx]])
        assignments = np.hstack(results)
        rows, blocks, cells, is_home_cell = assignments[:, np.argsort(assignments[0])]
        cell_structs = pa.StructArray.from_arrays(
            [blocks, cells, is_home_cell == 1], ["block", "cell", "at_home"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(quantized) + 1)).astype(np.int32),
            cell_structs,
        )

    return F.arrow_udf(
        assign_batch, "array<struct<block: bigint, cell: bigint, at_home: boolean>>"
    )("grid")


def _into_tiles(placed: DataFrame, values_per_cell: int) -> DataFrame:
    """Hash-partition each cell's points into bounded chunks. Each pair of chunks, including self-pairs, forms a tile."""
    cells = placed.withColumn(
        "cell", F.struct(F.size("grid").alias("n_dims"), "block", "cell")
    )
    n_chunks = F.ceil(F.sum("cell.n_dims") / (2 * values_per_cell)).alias("n_chunks")
    chunked = with_group_aggregates(cells, "cell", "point", n_chunks).withColumns(
        {
            "chunk": F.pmod(F.xxhash64("point"), F.col("n_chunks")),
            "other_chunk": F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)),
        }
    )
    chunk_pair = F.sort_array(F.array("chunk", "other_chunk")).alias("chunks")
    return chunked.withColumn("tile", F.struct("cell", chunk_pair)).drop(
        "cell", "n_chunks"
    )


def _find_edges_in_tile(tile: pa.Table, min_cosine: float, block_dims: int) -> pa.Table:
    """Return each matched point's neighbor count in this tile and an edge ``(a, b)`` to its local component root."""
    quantized, vectors = (
        pc.list_flatten(tile[name]).to_numpy().reshape(len(tile), -1)
        for name in ("grid", "vector")
    )
    vectors = _rescale_vectors(vectors)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    blocks = _split_dimensions(quantized.shape[1], min_cosine, block_dims)
    tile_block = tile["block"][0].as_py()
    group_sizes = tile["group_size"].to_numpy()
    nodes = tile["node"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    candidate_batches = (
        (blocks[:block], candidates)
        for block, (span, max_sq_dist) in enumerate(blocks)
        if tile_block in (block, ALL_BLOCKS)
        for candidates in _iter_candidate_pairs(
            tile, quantized[:, span].astype(np.float32), max_sq_dist
        )
    )
    for prev_blocks, candidates in candidate_batches:
        for a, b in np.array_split(
            candidates,
            1 + candidates.shape[1] * quantized.shape[1] // VALUES_PER_BATCH,
            axis=1,
        ):
            for prev_span, prev_max_sq_dist in prev_blocks:
                diffs = (quantized[a, prev_span] - quantized[b, prev_span]).astype(
                    np.int32
                )
                is_new = np.einsum("ij,ij->i", diffs, diffs) > prev_max_sq_dist
                a, b = a[is_new], b[is_new]
            is_match = (
                np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
                >= min_cosine
            )
            if is_match.any():
                a, b = a[is_match], b[is_match]
                np.add.at(n_links, np.r_[a, b], group_sizes[np.r_[b, a]])
                roots = merge_roots(roots, a, b)
    return pa.table(
        {"point": tile["point"], "n_links": n_links, "a": nodes, "b": nodes[roots]}
    ).filter(n_links > 0)


def _iter_candidate_pairs(
    tile: pa.Table, points: np.ndarray, max_sq_dist: int
) -> Iterator[np.ndarray]:
    """Yield each pair of tile rows within ``max_sq_dist`` once. Pairs of two replicas are handled in another cell."""
    is_home_cell, chunk, other_chunk = (
        tile[name].to_numpy() for name in ("at_home", "chunk", "other_chunk")
    )
    for build_chunk in np.unique(chunk[is_home_cell]):
        probe_idx = np.flatnonzero(other_chunk == build_chunk)
        build_idx = np.flatnonzero(is_home_cell & (chunk == build_chunk))
        for i, j in _range_join(points[probe_idx], points[build_idx], max_sq_dist):
            a, b = probe_idx[i], build_idx[j]
            yield np.stack([a, b])[:, ~is_home_cell[a] | (a < b)]


def _range_join(
    probe_points: np.ndarray, build_points: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within squared distance ``max_sq_dist``. A k-d tree prunes most comparisons."""
    splits = _compute_median_splits(
        build_points, (len(build_points) // POINTS_PER_LEAF).bit_length()
    )
    leaves = _positions_by_value(
        _find_cells_in_range(build_points, splits, -1)[1], 1 << len(splits)
    )
    # |p - r|^2 - |p|^2 is the dot product of (p, 1) and (-2r, |r|^2).
    left = np.column_stack([probe_points, np.ones(len(probe_points), np.float32)])
    right = np.column_stack([-2 * build_points, np.square(build_points).sum(axis=1)])
    thresholds = max_sq_dist - np.square(probe_points).sum(axis=1, keepdims=True)
    for start in range(0, len(probe_points), PROBES_PER_BATCH):
        point_idx, leaf_ids = _find_cells_in_range(
            probe_points[start : start + PROBES_PER_BATCH], splits, max_sq_dist
        )
        for leaf, positions in zip(leaves, _positions_by_value(leaf_ids, len(leaves))):
            probe_idx = start + point_idx[positions]
            for offset in range(0, len(leaf), 2 * POINTS_PER_LEAF):
                build_idx = leaf[offset : offset + 2 * POINTS_PER_LEAF]
                i, j = np.divmod(
                    np.flatnonzero(
                        left[probe_idx] @ right[build_idx].T <= thresholds[probe_idx]
                    ),
                    len(build_idx),
                )
                yield probe_idx[i], build_idx[j]


def _compute_median_splits(points: np.ndarray, depth: int) -> list[np.ndarray]:
    """Return the median splits of a k-d tree with ``depth`` levels, one array per level, cycling through the axes."""
    splits, cells = [], np.zeros(len(points), np.int64)
    for level in range(depth):
        values = points[:, level % points.shape[1]]
        medians = [
            np.median(values[indices]) if len(indices) else 0
            for indices in _positions_by_value(cells, 1 << level)
        ]
        splits.append(np.rint(medians).astype(np.float32))
        cells = 2 * cells + (values >= splits[-1][cells])
    return splits


def _find_cells_in_range(
    points: np.ndarray, splits: list[np.ndarray], max_sq_dist: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point index, cell) pairs within squared distance ``max_sq_dist``. Home cells come first, in point order."""
    point_idx = np.arange(len(points))
    cells = np.zeros(len(points), np.int64)
    sq_dists = np.zeros(points[:, : len(splits)].shape, np.float32)
    for level, boundaries in enumerate(splits):
        axis = level % points.shape[1]
        offsets = points[point_idx, axis] - boundaries[cells]
        cells = 2 * cells + (offsets >= 0)
        far_sq_dists = sq_dists.copy()
        far_sq_dists[:, axis] = np.maximum(far_sq_dists[:, axis], np.square(offsets))
        in_range = far_sq_dists.sum(axis=1) <= max_sq_dist
        point_idx = np.r_[point_idx, point_idx[in_range]]
        cells = np.r_[cells, cells[in_range] ^ 1]
        sq_dists = np.r_[sq_dists, far_sq_dists[in_range]]
    return point_idx, cells


def _positions_by_value(values: np.ndarray, n_values: int) -> list[np.ndarray]:
    return np.split(
        np.argsort(values, kind="stable"),
        np.bincount(values, minlength=n_values).cumsum(),
    )[:-1]


def _batch_by_length(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group lists by length and yield (row indices, value matrix) batches of bounded size."""
    lengths = pc.list_value_length(lists).to_numpy()
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            indices, min(len(indices), 1 + len(indices) * length // VALUES_PER_BATCH)
        ):
            yield rows, pc.list_flatten(lists.take(rows)).to_numpy().reshape(
                len(rows), length
            )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and divide by a power of two, which preserves cosine similarity and prevents overflow when squaring."""
    return np.ldexp(
        vectors,
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
        dtype=np.float64,
    )
