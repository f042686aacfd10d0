"""Arithmetic on counts that guards against overflow and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def widen_count(count: Column) -> Column:
    """Cast a count to decimal so that multiplying it by another count cannot overflow."""
    return count.cast("decimal(19,0)")


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient of two non-negative numbers as a bigint."""
    return F.call_function("div", dividend, divisor)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def zero_if_null(col_name: str) -> Column:
    """Fill nulls in a count column with 0, for example after an outer join."""
    return F.coalesce(col_name, F.lit(0)).alias(col_name)


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a deterministic 64-bit hash of the keys, unaffected by task retries or row order.

    ``salt`` keeps operations that share a seed independent. Without it, the files that a sample ranks
    first would be the same ones that the split assigned to the training set.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
