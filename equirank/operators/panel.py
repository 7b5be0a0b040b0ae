"""Ranks of a reading panel's entries by exact weighted mean.

Weights are whole numbers, so an entry's mean is a fraction of two exact sums.
Two such fractions can differ and still have the same nearest double. So an
entry is placed by that double first, and among entries with the same double
by the fraction's digits, which tell any two fractions of longs apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.functions.ratios import exact_ratio, fraction_digits
from equirank.operators.leniency import split_scores
from equirank.operators.ranking import RankSpec, rank_columns, value_positions
from equirank.runtime import materialize

FULL_WEIGHT = 100_000_000


def last_scores(scores: DataFrame, readers: DataFrame) -> DataFrame:
    """Each reader's last ``score`` of an entry, with the reader's ``weight_units``.

    Scores that are null or whose reader has no weight of at least 1 do not
    count. Copies of a score share its ``score_id``, so they fall together.
    """
    last = scores.where("score is not null").groupBy("reader_id", "entry_number").agg(
        F.max(F.struct("score_id", "score")).alias("last"))
    return last.join(readers.where("weight_units >= 1").select("reader_id", "weight_units"), "reader_id").select(
        "reader_id", "entry_number", "last.score", "weight_units")


def entry_sums(scores: DataFrame, readers: DataFrame) -> DataFrame:
    """``entry_number``, ``weighted_sum`` and ``weight_sum`` over its ``last_scores``."""
    return last_scores(scores, readers).groupBy("entry_number").agg(
        F.sum(F.col("score") * F.col("weight_units")).alias("weighted_sum"),
        F.sum("weight_units").alias("weight_sum"))


def rank_entries(scores: DataFrame, readers: DataFrame) -> DataFrame:
    """Every entry with its exact sums, weighted score, rank and number of ties.

    ``rank`` is 1 plus the number of entries with a greater fraction.
    ``equal_fractions`` and ``equal_doubles`` count the entries that share the
    fraction and the ``weighted_score``, the entry itself included.
    """
    entries = materialize(
        entry_sums(scores, readers)
        .withColumn("weighted_score", exact_ratio(F.col("weighted_sum"), F.col("weight_sum")))
        .withColumn("digits", fraction_digits("weighted_sum", "weight_sum")), "entry_sums")
    # Few different fractions share a double, however many entries share a fraction.
    ahead = (Window.partitionBy("weighted_score").orderBy(F.desc("digits"))
             .rowsBetween(Window.unboundedPreceding, -1))
    fractions = (entries.groupBy("weighted_score", "digits").agg(F.count("*").alias("equal_fractions"))
                 .withColumn("ahead", F.coalesce(F.sum("equal_fractions").over(ahead), F.lit(0))))
    places = value_positions(entries, "weighted_score").select(
        "weighted_score", F.col("ties").alias("equal_doubles"),
        (F.col("n") - F.col("below") - F.col("ties")).alias("greater"))
    return (entries.join(fractions.join(places, "weighted_score"), ["weighted_score", "digits"])
            .select("entry_number", "weighted_sum", "weight_sum", "weighted_score",
                    (F.col("greater") + F.col("ahead") + 1).alias("rank"), "equal_fractions", "equal_doubles"))


def rank_without_leniency(scores: DataFrame, readers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every entry ranked by its score without its readers' leniency, and every reader's leniency.

    ``weighted_score`` and ``num_readers`` are the entry's plain weighted mean and its number of scores.
    """
    rated = materialize(last_scores(scores, readers).withColumn("weight", F.col("weight_units") / FULL_WEIGHT), "last_scores")
    adjusted, leniencies = split_scores(rated)
    plain = rated.groupBy("entry_number").agg(
        exact_ratio(F.sum(F.col("score") * F.col("weight_units")), F.sum("weight_units")).alias("weighted_score"),
        F.count("*").alias("num_readers"))
    ranked = rank_columns(adjusted, "entry_number", [RankSpec("adjusted_score", None, "adjusted_rank")])
    return ranked.join(plain, "entry_number").select(
        "entry_number", "adjusted_score", "adjusted_rank", "weighted_score", "num_readers"), leniencies
