"""List an object store by key range, so that even a single flat prefix can be listed in parallel.

The key distribution is not known in advance. Each task paginates through its range until it reaches its key limit,
then splits the remainder based on the keys it has seen. The subranges are distributed to the tasks of the next pass,
so the number of passes is logarithmic in the number of keys.

A previous listing provides the key distribution. Ranges derived from it are balanced from the start, so a store
with few changes can be listed again in a single pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanprep import storage
from scanprep.functions.numbers import floor_div
from scanprep.operators.ordering import number_rows

MAX_BRANCHES = 64
GROWTH_HEADROOM = 0.25


def build_balanced_ranges(previous_listing: DataFrame, max_keys: int) -> DataFrame:
    """Split a previous listing into evenly sized ``(path, up_to]`` key ranges, one per partition.

    The ranges cover the key space without overlap, so a stale or unrelated listing only affects performance.
    Each leaves ``GROWTH_HEADROOM`` below ``max_keys``; ``list_range`` splits any range that outgrows the limit.
    """
    paths = previous_listing.select("path").dropna()
    range_size = max(int(max_keys * (1 - GROWTH_HEADROOM)), 1)
    n_paths = paths.count()
    row_number = F.col("number")
    numbered = number_rows(paths, ["path"], "number", start=1, n_rows=n_paths)
    boundaries = numbered.where(row_number % range_size == 0).select(
        floor_div(row_number, F.lit(range_size)).alias("number"), "path"
    )
    starts = boundaries.union(
        previous_listing.sparkSession.range(1).select("id", F.lit(""))
    )
    ends = boundaries.select(
        (row_number - 1).alias("number"), F.col("path").alias("up_to")
    )
    return (
        starts.join(ends, "number", "left")
        .repartitionById(n_paths // range_size + 1, row_number.cast("int"))
        .drop("number")
    )


def list_range(
    root: str, recursive: bool, max_keys: int, after: str, up_to: str | None
) -> Iterator[tuple]:
    """List up to ``max_keys`` keys in ``(after, up_to]``, then yield any remainder as subranges for the next pass."""
    seen_keys = []
    for entry in storage.list_keys(root, after, recursive):
        if up_to is not None and entry.name > up_to:
            return
        if len(seen_keys) == max_keys:
            for low, high in pairwise(
                [seen_keys[-1], *get_split_points_after(seen_keys, up_to), up_to]
            ):
                yield low, True, None, None, high
            return
        seen_keys.append(entry.name)
        if not entry.is_folder:
            yield entry.name, False, entry.size_bytes, entry.modified_micros, None


def get_split_points_after(seen_keys: Sequence[str], up_to: str | None) -> list[str]:
    """Return split points after the last seen key, varying each position of the common prefix and the one after it.

    Candidate characters, such as digits, come from the positions where the seen keys first differ. An empty range
    costs one request, and keys that follow a different pattern still fall into one of the ranges.
    """
    last_key = seen_keys[-1]
    prefix_len = len(os.path.commonprefix([seen_keys[0], seen_keys[-1]]))
    alphabet = sorted(
        {char for key in seen_keys for char in key[prefix_len : prefix_len + 2]}
    )
    sampled_chars = alphabet[:: len(alphabet) // MAX_BRANCHES + 1]
    split_points = {
        last_key[:i] + char for i in range(prefix_len + 1) for char in sampled_chars
    }
    return sorted(
        point
        for point in split_points
        if last_key < point and (up_to is None or point < up_to)
    )
