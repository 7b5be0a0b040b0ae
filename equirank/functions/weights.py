"""The step schedule that turns a rater's deviation into a weight.

Weights are held as integer hundredths so that sums over raters are exact
longs; a weighted mean is divided once, at the end, and equal fractions
therefore always produce equal doubles whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed schedule: (deviation cutoff, weight). A deviation at or below a
# cutoff gets that cutoff's weight; above the last cutoff the last weight holds.
DEFAULT_SCHEDULE: tuple[tuple[float, float], ...] = (
    (0.5512, 1.00),
    (0.6862, 0.90),
    (0.8023, 0.85),
    (1.0166, 0.60),
    (1.2798, 0.45),
    (1.3746, 0.30),
)

# Quantiles of the observed deviations and the weight each one carries when
# a schedule is derived from the session itself.
QUANTILE_WEIGHTS: tuple[tuple[float, float], ...] = (
    (0.5, 1.0),
    (0.75, 0.9),
    (0.85, 0.8),
    (0.9, 0.7),
    (0.95, 0.6),
    (0.99, 0.4),
)

# Deviations are float sums; comparing them to cutoffs after rounding to this
# many decimals makes the weight independent of summation order.
DEVIATION_DECIMALS = 9


def to_hundredths(weight: float) -> int:
    return int(round(weight * 100))


def step_weight_hundredths(deviation: Column,
                           schedule: Sequence[tuple[float, float]] = DEFAULT_SCHEDULE,
                           above_last: float | None = None) -> Column:
    """Weight in hundredths of the first cutoff at or above ``deviation``.

    ``schedule`` is applied in the given order, so repeated cutoffs are fine:
    the first match wins. ``above_last`` defaults to the last weight.
    """
    if not schedule:
        raise ValueError("a weight schedule needs at least one cutoff")
    tail = schedule[-1][1] if above_last is None else above_last
    expr = None
    for cutoff, weight in schedule:
        cond = deviation <= F.lit(float(cutoff))
        value = F.lit(to_hundredths(weight)).cast("long")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(to_hundredths(tail)).cast("long"))


def step_weight_from_table(deviation: Column, cutoffs: Column, weights: Column,
                           above_last: float) -> Column:
    """Step weight in hundredths from array columns of cutoffs and weights.

    Used when the schedule is itself derived from data (one row, broadcast):
    the first cutoff at or above the deviation wins.
    """
    pairs = F.arrays_zip(cutoffs.alias("c"), weights.alias("w"))
    hits = F.filter(pairs, lambda p: deviation <= p["c"])
    first = F.get(hits, 0)
    return F.coalesce(first["w"], F.lit(to_hundredths(above_last)).cast("long"))
