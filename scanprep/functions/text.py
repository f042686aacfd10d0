"""Expressions for trimming whitespace and formatting chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanprep.functions.numbers import widen_count, floor_div

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def format_count_with_percent(count: Column, total: Column) -> Column:
    """Format a count like ``12 (34.5%)``. The percentage uses integer arithmetic and rounds half up."""
    tenths = F.when(
        total > 0, floor_div(widen_count(count) * 2000 + total, widen_count(total) * 2)
    ).otherwise(0)
    parts = (
        count,
        F.lit(" ("),
        floor_div(tenths, F.lit(10)),
        F.lit("."),
        tenths % 10,
        F.lit("%)"),
    )
    return F.concat(*(part.cast("string") for part in parts))
