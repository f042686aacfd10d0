"""Helper expressions for array columns, evaluated per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for use in ``body``, so Spark does not re-evaluate it per reference and array element."""
    return F.transform(F.array(value), body)[0]


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of an integer array, using ``combine`` with an initial value of 0.

    Uses square-root decomposition (per-chunk subtotals) to avoid quadratic time on long arrays.
    """

    def scan(values: Column) -> Column:
        chunk_size = F.sqrt(F.size(values)).cast("int") + 1

        def fold_slice(
            array: Column, offset: Column, length: Column, initial: Column
        ) -> Column:
            return F.aggregate(F.slice(array, offset + 1, length), initial, combine)

        def fold_prefix(subtotals: Column, index: Column) -> Column:
            full_chunks_total = fold_slice(
                subtotals, F.lit(0), (index / chunk_size).cast("int"), F.lit(0)
            )
            return fold_slice(
                values,
                index - index % chunk_size,
                index % chunk_size,
                full_chunks_total,
            )

        chunk_totals = F.transform(
            F.sequence(F.lit(0), chunk_size - 1),
            lambda i: fold_slice(values, i * chunk_size, chunk_size, F.lit(0)),
        )
        return let(
            chunk_totals,
            lambda subtotals: F.transform(
                values, lambda _, index: fold_prefix(subtotals, index)
            ),
        )

    return let(numbers, scan)
