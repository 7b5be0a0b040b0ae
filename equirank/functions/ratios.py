"""Column expressions for exact ratios, ranks and the average-rank percentile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DIGITS = 18
# Different fractions of two longs are over 10^-38 apart.
GROUPS = 3


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Nearest double to ``numerator / denominator`` for two exact longs.

    Both operands are converted once and divided once, so equal fractions
    give equal doubles. A zero denominator gives null.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def competition_rank(greater: Column) -> Column:
    """Rank where the best is 1 and ties share the smallest rank."""
    return (greater + F.lit(1)).cast("long")


def average_rank_percentile(below: Column, ties: Column, n: Column) -> Column:
    """Average ascending rank over ``n``: ``(2*below + ties + 1) / (2*n)``.

    For values 1, 2, 2, 3 this gives .25, .625, .625 and 1.
    """
    return (F.lit(2) * below + ties + F.lit(1)).cast("double") / (F.lit(2) * n).cast("double")


def fraction_digits(numerator: str, denominator: str) -> Column:
    """The whole part of a fraction, then its first 54 decimals as three longs.

    Equal fractions have equal arrays, and arrays are ordered as the fractions
    are. Both columns are longs that are not negative. A zero denominator gives
    an array of nulls.
    """
    denominator = f"nullif({denominator}, 0)"
    whole = f"cast({denominator} as decimal(19, 0))"
    rest = f"cast({numerator} % {denominator} as decimal(19, 0))"
    digits = [f"{numerator} div {denominator}"]
    for _ in range(GROUPS):
        shifted = f"({rest} * cast(1{'0' * DIGITS} as decimal(19, 0)))"
        digits.append(f"{shifted} div {whole}")
        rest = f"cast({shifted} % {whole} as decimal(19, 0))"
    return F.expr(f"array({', '.join(digits)})")
