"""Number formatting that matches round-half-even on exact binary values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed6(value: Column) -> Column:
    """Six-decimal text of a double, rounded half-to-even at 1e-6 first.

    Java's formatter rounds decimal ties up, so the value is first rounded with
    ``rint`` (half-to-even) at the sixth decimal; the formatter then only pads.
    """
    return F.format_string("%.6f", F.rint(value * F.lit(1e6)) / F.lit(1e6))


def one_decimal_exact(value: Column) -> Column:
    """One-decimal text of a double rounded from its exact binary value.

    ``0.35`` is stored as 0.34999999999999997..., so it prints as ``0.3``;
    ``0.25`` is an exact tie and prints as ``0.2`` (half-to-even).  Scaling by
    ten in floating point can land exactly on a ``.5`` tie; in that case the
    rounding error of the scaling (an exact two-sum of ``8v + 2v``) tells on
    which side of the tie the true value lies.
    """
    eight = value * F.lit(8.0)
    two = value * F.lit(2.0)
    scaled = eight + two
    back = scaled - eight
    error = (eight - (scaled - back)) + (two - back)
    low = F.floor(scaled)
    is_tie = (scaled - low) == F.lit(0.5)
    low_is_even = F.pmod(low, F.lit(2)) == 0
    tie_digit = (
        F.when(error > 0, low + 1)
        .when(error < 0, low)
        .when(low_is_even, low)
        .otherwise(low + 1)
    )
    digit = F.when(is_tie, tie_digit).otherwise(F.rint(scaled))
    return F.format_string("%.1f", digit / F.lit(10.0))
