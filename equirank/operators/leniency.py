"""A reading panel's scores split into each entry's merit and each reader's leniency.

Few readers see each entry, so a plain mean partly reflects who happened to read
it. Merits and leniencies together minimise

    sum of weight * (score - base - merit - leniency)^2 + sum of merit^2 + sum of leniency^2

With the merits known, a reader's leniency is a weighted mean of what they leave
unexplained. That leaves one linear equation per entry. Conjugate gradients solve
them: each step is one pass over the scores, and the driver sees only a few sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from equirank.operators.skew import join_lookup
from equirank.runtime import materialize

# How far any merit may lie from the exact solution.
PRECISION = 1e-8


def _leniencies(scores: DataFrame, readers: DataFrame, left: Column) -> DataFrame:
    """Per reader, the leniency that fits ``left``, what remains of each of their scores."""
    sums = scores.groupBy("reader_id").agg(F.sum(F.col("weight") * left).alias("left"))
    return readers.join(sums, "reader_id").select("reader_id", "scores", (F.col("left") / F.col("pull")).alias("leniency"))


def _per_entry(scores: DataFrame, leniencies: DataFrame) -> DataFrame:
    """Per entry, the weighted sum ``given`` of its readers' leniencies."""
    # Written first, as the join reads this table for frequent and for other readers.
    found = materialize(leniencies, "leniencies")
    return join_lookup(scores, found, "reader_id", "scores").groupBy("entry_number").agg(
        F.sum(F.col("weight") * F.col("leniency")).alias("given"))


def _write_step(scores: DataFrame, readers: DataFrame, state: DataFrame) -> tuple[DataFrame, dict]:
    """Add ``change``, how the equations answer to the direction ``way``, and the sums that the next step needs."""
    moved = scores.join(state.select("entry_number", "way"), "entry_number")
    answer = _per_entry(scores, _leniencies(moved, readers, F.col("way")))
    seen = Observation()
    rest, change, pull = F.col("rest"), F.col("change"), F.col("pull")
    step = (state.join(answer, "entry_number").withColumn("change", pull * F.col("way") - F.col("given")).drop("given")
            .observe(seen, F.sum(rest * rest / pull).alias("rest_rest"), F.sum(F.col("way") * change).alias("way_change"),
                     F.sum(rest * change / pull).alias("rest_change"), F.sum(change * change / pull).alias("change_change"),
                     F.max(F.abs(rest / pull)).alias("largest")))
    return materialize(step, "merits"), seen.get


def split_scores(rated: DataFrame, precision: float = PRECISION) -> tuple[DataFrame, DataFrame]:
    """Tables of every entry's ``adjusted_score`` and of every reader's ``leniency``.

    ``rated`` has ``entry_number``, ``reader_id``, ``score`` and a positive ``weight``, once
    per reader and entry. Steps go on until no merit can be further than
    ``precision`` from the solution. An empty table gives two empty ones.
    """
    weight = F.col("weight")
    base, = rated.agg(F.try_divide(F.sum(weight * F.col("score")), F.sum(weight))).first()
    scores = materialize(rated.select("entry_number", "reader_id", "weight",
                                      (F.col("score") - F.lit(base).cast("double")).alias("left")), "panel_scores")
    readers = materialize(scores.groupBy("reader_id").agg(
        (F.sum(weight) + 1).alias("pull"), F.count("*").alias("scores")), "panel_readers")
    entries = scores.groupBy("entry_number").agg(
        (F.sum(weight) + 1).alias("pull"), F.sum(weight * F.col("left")).alias("own"))
    # Start from merits of zero. ``rest`` is what the equations still lack, and the first direction follows it.
    state = (entries.join(_per_entry(scores, _leniencies(scores, readers, F.col("left"))), "entry_number")
             .withColumn("rest", F.col("own") - F.col("given"))
             .select("entry_number", "pull", F.lit(0.0).alias("merit"), "rest", (F.col("rest") / F.col("pull")).alias("way")))
    state = materialize(state, "merits")
    # No merit is further from the solution than its largest step times the largest pull.
    pull = state.agg(F.max("pull")).first()[0] or 1.0
    state, sums = _write_step(scores, readers, state)
    while sums["largest"] and sums["largest"] * pull > precision:
        length = sums["rest_rest"] / sums["way_change"]
        after = sums["rest_rest"] - 2 * length * sums["rest_change"] + length ** 2 * sums["change_change"]
        turn = max(after, 0.0) / sums["rest_rest"]
        rest = F.col("rest") - length * F.col("change")
        state, sums = _write_step(scores, readers, state.select(
            "entry_number", "pull", (F.col("merit") + length * F.col("way")).alias("merit"), rest.alias("rest"),
            (rest / F.col("pull") + turn * F.col("way")).alias("way")))
    unexplained = scores.join(state.select("entry_number", "merit"), "entry_number")
    return (state.select("entry_number", (F.lit(base) + F.col("merit")).alias("adjusted_score")),
            _leniencies(unexplained, readers, F.col("left") - F.col("merit")).select("reader_id", "leniency", "scores"))
