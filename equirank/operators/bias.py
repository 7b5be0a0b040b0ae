"""Rater bias: score distributions, group baselines, deviations and weights.

For rater i, group g and score level j:

    share(i,g,j)   = ratings by i in g with score j / ratings by i in g
    baseline(g,j)  = sum over raters of g of share(i,g,j) / raters of g
    deviation(i,g) = sum over the levels j of g of |share(i,g,j) - baseline(g,j)|

A level the rater never used contributes its whole baseline, so the dense
sum equals ``sum_obs |share - baseline| + (total_baseline(g) - sum_obs baseline)``
over the levels the rater did use. That needs no pivot, works for any
score scale, and keeps every intermediate at (rater, group, level) grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.functions.weights import (
    DEFAULT_SCHEDULE,
    DEVIATION_DECIMALS,
    QUANTILE_WEIGHTS,
    step_weight_hundredths,
)

RG = ("rater_email", "candidate_group")


def score_distribution(clean: DataFrame) -> DataFrame:
    """(rater_email, candidate_group, score, ratings, share)."""
    counts = clean.groupBy(*RG, "score").agg(F.count(F.lit(1)).alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy(*RG))
    return counts.withColumn("share", F.col("ratings") / total)


def distribution_pivot(dist: DataFrame, levels: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """One row per (rater, group) with a share column per level, gaps as 0."""
    levels = list(levels)
    cols = [F.coalesce(F.max(F.when(F.col("score") == lv, F.col("share"))), F.lit(0.0))
            .alias(f"share_{lv}") for lv in levels]
    other = F.coalesce(F.sum(F.when(~F.col("score").isin(levels), F.col("share"))), F.lit(0.0))
    return dist.groupBy(*RG).agg(*cols, other.alias("other_share"))


def group_baseline(dist: DataFrame) -> DataFrame:
    """(candidate_group, score, baseline, raters): mean share, each rater counting once.

    A rater is counted where their lowest score is, so one aggregate and a window
    over the small (group, level) table give baseline and raters.
    """
    lowest = F.min("score").over(Window.partitionBy(*RG))
    sums = dist.withColumn("_counts", F.col("score") == lowest).groupBy("candidate_group", "score").agg(
        F.sum("share").alias("_share_sum"), F.count_if("_counts").alias("_raters"))
    raters = F.sum("_raters").over(Window.partitionBy("candidate_group")).cast("long")
    return sums.withColumn("raters", raters).select(
        "candidate_group", "score", (F.col("_share_sum") / F.col("raters")).alias("baseline"),
        "raters")


def pooled_baseline(clean: DataFrame) -> DataFrame:
    """(candidate_group, score, ratings, total, baseline): share of all ratings in the group."""
    counts = clean.groupBy("candidate_group", "score").agg(F.count(F.lit(1)).alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy("candidate_group"))
    return counts.withColumn("total", total).select(
        "candidate_group", "score", "ratings", F.col("total").cast("long"),
        (F.col("ratings") / F.col("total")).alias("baseline"))


def rater_deviation(dist: DataFrame, baseline: DataFrame) -> DataFrame:
    """(rater_email, candidate_group, deviation, num_ratings), deviation rounded to 9 places.

    The baseline has one row per (group, level), a few dozen whatever the number
    of ratings, so it is broadcast: a shuffle on those keys would have few tasks.
    """
    total = F.sum("baseline").over(Window.partitionBy("candidate_group"))
    lookup = baseline.select("candidate_group", "score", "baseline", total.alias("_total"))
    joined = dist.join(F.broadcast(lookup), ["candidate_group", "score"])
    dev = (F.sum(F.abs(F.col("share") - F.col("baseline")) - F.col("baseline"))
           + F.first("_total"))
    out = joined.groupBy(*RG).agg(dev.alias("_dev"), F.sum("ratings").alias("num_ratings"))
    return out.select(*RG, F.round(F.greatest(F.col("_dev"), F.lit(0.0)), DEVIATION_DECIMALS)
                      .alias("deviation"), F.col("num_ratings").cast("long"))


def rater_weights(deviation: DataFrame,
                  schedule: Sequence[tuple[float, float]] = DEFAULT_SCHEDULE,
                  above_last: float | None = None) -> DataFrame:
    """Adds weight and weight_hundredths by the step schedule."""
    hundredths = step_weight_hundredths(F.col("deviation"), schedule, above_last)
    return deviation.withColumn("weight_hundredths", hundredths).withColumn(
        "weight", F.col("weight_hundredths") / F.lit(100.0))


def effective_rater_weight(weights: DataFrame, *periods: str) -> DataFrame:
    """Per rater, and per value of the columns ``periods``: groups rated and the exact sum of their group weights."""
    return weights.groupBy("rater_email", *periods).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("weight_hundredths").alias("effective_hundredths"),
        F.sum("num_ratings").alias("num_ratings"),
    ).select("rater_email", *periods, F.col("groups").cast("long"),
             (F.col("effective_hundredths") / F.lit(100.0)).alias("effective_weight"),
             F.col("effective_hundredths").cast("long"), F.col("num_ratings").cast("long"))


def rater_group_coverage(weights: DataFrame) -> DataFrame:
    """Per rater: ratings per group, and how much summing over groups inflates the weight.

    ``matched_hundredths`` is the rating-weighted mean of the rater's group
    weights, the weight an average rating of theirs would carry if weighted
    by its own group; ``inflation`` is effective_hundredths over it, so a
    rater of three groups at equal weight shows 3.
    """
    per_rater = weights.groupBy("rater_email").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("num_ratings").alias("num_ratings"),
        F.map_from_entries(F.array_sort(F.collect_list(
            F.struct("candidate_group", "num_ratings")))).alias("group_ratings"),
        F.sum("weight_hundredths").alias("effective_hundredths"),
        F.sum(F.col("num_ratings") * F.col("weight_hundredths")).alias("_nw"),
    )
    matched = F.col("_nw") / F.col("num_ratings")
    return per_rater.select(
        "rater_email", F.col("groups").cast("long"), F.col("num_ratings").cast("long"),
        "group_ratings", F.col("effective_hundredths").cast("long"),
        matched.alias("matched_hundredths"),
        (F.col("effective_hundredths") / matched).alias("inflation"))


def weight_level_counts(weights: DataFrame) -> DataFrame:
    """Rows per (group, weight) and per weight over all groups (group null)."""
    agg = weights.rollup("weight", "candidate_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("rater_email").alias("raters"),
        F.avg("deviation").alias("mean_deviation"),
        F.grouping("weight").alias("_gw"),
    )
    return agg.filter(F.col("_gw") == 0).select(
        "candidate_group", "weight", F.col("rows").cast("long"), F.col("raters").cast("long"),
        "mean_deviation")


def rater_mean(clean: DataFrame) -> DataFrame:
    """Per rater over all groups: mean, count and range of cleaned scores."""
    return clean.groupBy("rater_email").agg(
        F.avg("score").alias("avg_score"),
        F.count(F.lit(1)).alias("num_ratings"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def rater_report(dist: DataFrame, weights: DataFrame, means: DataFrame) -> DataFrame:
    """Per (rater, group): shares by level, count, deviation, weight, overall mean.

    The shares of one (rater, group) are one entry per level the rater used.
    """
    shares = dist.groupBy(*RG).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("score", "share"))))
        .alias("shares"))
    return (shares.join(weights, list(RG))
            .join(means.select("rater_email", "avg_score"), "rater_email")
            .select(*RG, "shares", "num_ratings", "deviation", "weight", "avg_score"))


def calibrate_cutoffs_approx(deviation: DataFrame,
                             quantile_weights: Sequence[tuple[float, float]] = QUANTILE_WEIGHTS,
                             accuracy: int = 10_000) -> DataFrame:
    """Cutoffs from a bounded-memory quantile sketch of the deviations.

    The rank error of each cutoff is at most n / accuracy.
    """
    qs = [float(q) for q, _ in quantile_weights]
    sketch = deviation.agg(F.percentile_approx("deviation", qs, accuracy).alias("_cuts"))
    table = F.array(*[F.struct(F.lit(q).alias("quantile"), F.lit(float(w)).alias("weight"),
                               F.lit(i).alias("_i")) for i, (q, w) in enumerate(quantile_weights)])
    return sketch.select(F.inline(table), "_cuts").select(
        "quantile", F.element_at("_cuts", F.col("_i") + 1).alias("cutoff"), "weight")


def mean_shift_normalize(clean: DataFrame, target: float = 3.0, min_ratings: int = 10,
                         exempt_groups: Sequence[str] = ("2",)) -> DataFrame:
    """Deprecated normalization: shift a rater's scores in a group to mean ``target``.

    A rating is shifted when its group is not exempt and its rater has at
    least ``min_ratings`` cleaned ratings over all groups.
    """
    per_rg = clean.groupBy(*RG).agg(F.avg("score").alias("_rg_mean"),
                                    F.count(F.lit(1)).alias("_rg_n"))
    per_r = per_rg.withColumn("_r_n", F.sum("_rg_n").over(Window.partitionBy("rater_email")))
    rated = clean.join(per_r.select(*RG, "_rg_mean", "_r_n"), list(RG))
    shifted = (~F.col("candidate_group").isin(list(exempt_groups))) & (F.col("_r_n") >= min_ratings)
    value = F.when(shifted, F.col("score") - F.col("_rg_mean") + F.lit(float(target))) \
        .otherwise(F.col("score").cast("double"))
    return rated.groupBy("candidate_number", "candidate_group").agg(
        F.avg(value).alias("mean_shifted_score"),
        F.count(F.lit(1)).alias("num_raters"),
        F.count_if(shifted).alias("shifted_raters"),
    )


def bloc_scoring(clean: DataFrame, members: DataFrame) -> DataFrame:
    """How each class year marks each candidate group, next to everyone else.

    A rating's gap is its score minus the mean score that raters outside the
    class year gave the same candidate; a rating without any is left out.
    Raters without a class year are in no bloc but count as everyone else. A
    cleaned rating's rater has equal roster rows, so any of them gives the year.
    """
    years = members.groupBy("member_email").agg(F.max("class_year").alias("class_year"))
    rated = clean.join(years, clean["rater_email"] == years["member_email"]).select(*clean.columns, "class_year")
    everyone = Window.partitionBy("candidate_number")
    blocs = rated.groupBy("candidate_number", "class_year").agg(F.count("*").alias("n"), F.sum("score").alias("sum"))
    others = (blocs.select("candidate_number", "class_year", (F.sum("n").over(everyone) - F.col("n")).alias("n"),
                           (F.sum("sum").over(everyone) - F.col("sum")).alias("sum"))
              .where("n > 0").select("candidate_number", "class_year", (F.col("sum") / F.col("n")).alias("others_mean")))
    by_rater = rated.join(others, ["candidate_number", "class_year"]).groupBy(
        "class_year", "candidate_group", "rater_email").agg(
        F.count("*").alias("n"), F.sum("score").alias("sum"), F.sum(F.col("score") - F.col("others_mean")).alias("gap"))
    return by_rater.groupBy("class_year", "candidate_group").agg(
        F.sum("n").alias("num_ratings"), F.count("*").alias("num_raters"),
        (F.sum("sum") / F.sum("n")).alias("avg_score"), F.round(F.sum("gap") / F.sum("n"), 9).alias("avg_gap"))
