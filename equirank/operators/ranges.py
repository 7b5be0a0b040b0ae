"""Between which ranks a candidate could stand by chance alone.

A weighted mean of few ratings is uncertain. The spread of scores about their
candidates' means gives each score a margin. Two candidates are told apart only
where their intervals do not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.operators.ranking import order_bucket
from equirank.runtime import materialize

# Half the width of a 95% interval, in standard errors.
STANDARD_ERRORS = 1.96
SAME = 1e-9


def score_intervals(rated: DataFrame, scores: DataFrame) -> DataFrame:
    """``candidate_number``, ``weighted_score``, ``low_score`` and ``high_score`` of every scored candidate.

    ``rated`` has each cleaned rating with its weight ``e``. Both bounds are null
    if no candidate has two ratings, since nothing then tells how scores spread.
    """
    sums = materialize(rated.groupBy("candidate_number").agg(
        F.count("*").alias("ratings"), (F.var_pop("score") * F.count("*")).alias("squares"),
        (F.sqrt(F.sum(F.col("e") * F.col("e"))) / F.sum("e")).alias("error")), "score_errors")
    spread = sums.agg(F.sqrt(F.try_divide(F.sum("squares"), F.sum("ratings") - F.count("*")))).first()[0]
    margin = F.lit(STANDARD_ERRORS) * F.lit(spread).cast("double") * F.col("error")
    return scores.join(sums, "candidate_number").select(
        "candidate_number", "weighted_score", (F.col("weighted_score") - margin).alias("low_score"),
        (F.col("weighted_score") + margin).alias("high_score"))


def _clearly_apart(intervals: DataFrame) -> DataFrame:
    """Per candidate, how many intervals lie wholly above its own (``above``) and wholly below it (``below``).

    Both are counts of numbers greater than a given one: of low ends above its
    high end, and, with all signs turned, of high ends below its low end. Counted
    and asked numbers are sorted together, in buckets that keep their order.
    """
    def point(side: str, value, counted: int):
        return F.struct(F.lit(side).alias("side"), value.alias("value"), F.lit(counted).alias("counted"))

    low, high = F.col("low_score"), F.col("high_score")
    points = intervals.where("low_score is not null").select("candidate_number", F.inline(F.array(
        point("above", low, 1), point("above", high + SAME, 0),
        point("below", -high, 1), point("below", -low + SAME, 0))))
    values = (points.groupBy("side", "value").agg(F.sum("counted").alias("counted"))
              .withColumn("bucket", order_bucket(F.col("value"))))
    later_buckets = Window.partitionBy("side").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    later_values = Window.partitionBy("side", "bucket").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = values.groupBy("side", "bucket").agg(F.sum("counted").alias("counted")).select(
        "side", "bucket", F.coalesce(F.sum("counted").over(later_buckets), F.lit(0)).alias("beyond"))
    greater = (values.withColumn("greater", F.coalesce(F.sum("counted").over(later_values), F.lit(0)))
               .join(buckets, ["side", "bucket"])
               .select("side", "value", (F.col("greater") + F.col("beyond")).alias("greater")))
    return points.where("counted = 0").join(greater, ["side", "value"]).groupBy("candidate_number").agg(
        *[F.max(F.when(F.col("side") == side, F.col("greater"))).alias(side) for side in ("above", "below")])


def rank_ranges(rated: DataFrame, scores: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each candidate's score interval, its rank, and the best and worst rank that chance alone could give it."""
    intervals = materialize(score_intervals(rated, scores), "score_intervals")
    candidates = intervals.count()
    above, below = [F.coalesce(F.col(name), F.lit(0)) for name in ("above", "below")]
    return (intervals.join(ranks.select("candidate_number", "rank"), "candidate_number")
            .join(_clearly_apart(intervals), "candidate_number", "left")
            .select("candidate_number", "weighted_score", "low_score", "high_score", "rank",
                    (above + 1).cast("long").alias("best_rank"), (F.lit(candidates) - below).cast("long").alias("worst_rank")))
