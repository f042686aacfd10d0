"""Utilities for fitting small models: size-bounded training samples and an optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.llm.frames import with_group_aggregates
from scanprep.session import materialize
from scanprep.sources.tables import create_small_table


def sampling_columns() -> list[Column]:
    """Return the hash and byte length of the ``text`` column, which ``collect_bounded_sample`` uses to select texts."""
    return [
        F.xxhash64("text").alias("text_hash"),
        F.octet_length("text").alias("n_bytes"),
    ]


def collect_bounded_sample(
    texts: DataFrame, metadata: DataFrame, max_texts: int, max_bytes: int
) -> tuple[list, pa.Array]:
    """Collect the groups and full texts of a deterministic sample within both limits, deduplicated per group.

    ``metadata`` holds the ``sampling_columns`` and a ``group`` for each text. Groups are sampled round-robin, so
    rare ones are well represented. A text larger than 1% of ``max_bytes`` is included only if there is budget
    left at the end, or if its group has no shorter text.
    """
    groups, hashes, sampled_texts = _select_sample(
        texts, metadata, max_texts, max_bytes
    )
    text_by_hash = dict(sampled_texts.collect())
    return groups, pa.array(
        [text_by_hash[text_hash] for text_hash in hashes], pa.string()
    )


def fit_on_sample(
    texts: DataFrame,
    metadata: DataFrame,
    max_texts: int,
    max_bytes: int,
    fit: Callable[[list, pa.Array], np.ndarray],
) -> np.ndarray:
    """Run ``fit`` on an executor, on the same sample as ``collect_bounded_sample``, and return the parameter vector.

    Fitting needs many times the sample size in memory. Executors are sized for such batches of text, while
    the driver receives no text and only needs memory for the parameters.
    """
    groups, hashes, sampled_texts = _select_sample(
        texts, metadata, max_texts, max_bytes
    )
    if not hashes:
        return fit(groups, pa.array([], pa.string()))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches)
        indices = pc.index_in(pa.array(hashes, pa.int64()), sample["text_hash"])
        sample = sample["text"].take(indices).combine_chunks().cast(pa.string())
        yield pa.record_batch(
            [[np.float64(fit(groups, sample)).tobytes()]], names=["parameters"]
        )

    [(parameters,)] = (
        sampled_texts.repartition(1)
        .mapInArrow(fit_partition, "parameters binary")
        .collect()
    )
    return np.frombuffer(parameters)


def _select_sample(
    texts: DataFrame, metadata: DataFrame, max_texts: int, max_bytes: int
) -> tuple[list, list[int], DataFrame]:
    """Return the sampled groups and hashes in sample order, and a DataFrame of their ``text_hash`` and ``text``."""
    is_long = F.col("n_bytes") > max_bytes // 100
    priority = F.struct(
        (F.col("n_bytes") * is_long.cast("int")).alias("excess"), "text_hash"
    )
    group_aggs = [F.min(priority).alias("first"), F.count("*").alias("n_texts")]
    candidates = materialize(metadata.where(F.col("n_bytes") <= max_bytes).distinct())
    with_stats = with_group_aggregates(candidates, "group", "text_hash", *group_aggs)
    # Hashes are uniform, so they estimate a text's rank within its group without a per-group sort.
    expected_rank = (F.col("text_hash") / 2.0**64 + 0.5) * F.col("n_texts")
    ordered = with_stats.orderBy(
        priority != F.col("first"), is_long, expected_rank, "text_hash", "group"
    )
    selected, remaining_bytes = [], max_bytes
    for row in ordered.limit(max_texts).collect():
        if row.n_bytes <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.n_bytes
    hashes_df = create_small_table(
        texts.sparkSession, [(row.text_hash,) for row in selected], "text_hash bigint"
    )
    sampled_texts = texts.select(F.xxhash64("text").alias("text_hash"), "text").join(
        F.broadcast(hashes_df), "text_hash", "semi"
    )
    return (
        [row.group for row in selected],
        [row.text_hash for row in selected],
        sampled_texts.distinct(),
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_steps: int,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS, starting at the origin. ``objective`` returns its value and gradient."""
    params = np.zeros(n_params)
    history = deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        while gradient @ direction > 1e-9:
            new_loss, new_gradient = objective(params - direction)
            if new_loss <= loss - 1e-4 * (gradient @ direction):
                break
            direction /= 2
        else:
            return params
        if direction @ (gradient - new_gradient) > 0:
            history.append((direction, gradient - new_gradient))
        params = params - direction
        loss = new_loss
        gradient = new_gradient
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
