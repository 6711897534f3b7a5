"""The rank arithmetic: which values are 32-bit floats and which are doubles.

A starting rank, a share, the report threshold and a reported rank are
32-bit floats; the damping, the sum of shares and a stored rank are doubles.
Keeping exactly these roundings makes results reproducible bit for bit: float
shares add exactly in a double whatever the order of summation, so the sum
does not depend on how Spark partitions the contributions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAMPING = 0.85
ITERATIONS = 8
REPORT_FACTOR = 5.0


def f32(col: Column) -> Column:
    """Round to the nearest 32-bit float."""
    return col.cast("float")


def start_rank(n: Column) -> Column:
    """f32(1/N) as a double; null when N is 0."""
    return F.when(n > 0, f32(F.lit(1.0) / n).cast("double"))


def base_term(n: Column, damping: float = DAMPING) -> Column:
    """(1 - d)/N in double, with 1 - d computed in double; null when N is 0."""
    return F.when(n > 0, F.lit(1.0 - damping) / n)


def threshold(n: Column, factor: float = REPORT_FACTOR) -> Column:
    """Report threshold f32(factor/N); null when N is 0."""
    return F.when(n > 0, f32(F.lit(float(factor)) / n))


def share(rank: Column, degree: Column) -> Column:
    """A page's share for each of its out-links: f32(f32(rank) / degree)."""
    return f32(f32(rank) / degree)


def damped(base: Column, received: Column, damping: float = DAMPING) -> Column:
    """New rank (1 - d)/N + d * (sum of shares received), in double."""
    return base + F.coalesce(received, F.lit(0.0)) * F.lit(damping)


def reported(rank: Column, limit: Column) -> Column:
    """f32(rank) >= limit; equality and +Infinity pass, NaN never does."""
    r = f32(rank)
    return ~F.isnan(r) & (r >= limit)
