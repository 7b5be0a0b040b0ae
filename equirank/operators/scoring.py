"""Per-candidate scores: plain and bias-weighted means, counts and extremes.

Every per-candidate figure comes out of one grouped aggregate, so the ratings
are shuffled by candidate once, after a map-side partial aggregate; a
candidate holding a large share of all ratings is absorbed there. The
weighted mean is an exact ratio of two long sums of weight hundredths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.functions.ratios import exact_ratio
from equirank.operators.lists import ordered_lists
from equirank.operators.skew import join_lookup


# The figures that a reader of the scores needs, without the sums that ranking uses.
SCORE_COLUMNS = ("candidate_number", "candidate_group", "weighted_score", "unweighted_score", "num_raters",
                 "lowest_score", "lowest_rater", "highest_score", "highest_rater")
WEIGHTED_FRACTION = ("weighted_sum", "weight_sum")
PLAIN_FRACTION = ("score_sum", "num_raters")


def weighted_ratings(clean: DataFrame, effective: DataFrame) -> DataFrame:
    """Cleaned ratings with the rater's effective weight in hundredths as ``e``."""
    return clean.join(effective.select("rater_email", F.col("effective_hundredths").alias("e")),
                      "rater_email")


def candidate_mean(clean: DataFrame) -> DataFrame:
    """Plain mean, rating count and score sum per candidate."""
    return clean.groupBy("candidate_number", "candidate_group").agg(
        F.avg("score").alias("unweighted_score"),
        F.count(F.lit(1)).alias("num_raters"),
        F.sum("score").alias("score_sum"),
    )


def candidate_weighted_mean(rated: DataFrame) -> DataFrame:
    """weighted_score = sum(score * e) / sum(e) per candidate, with both exact sums."""
    sums = rated.groupBy("candidate_number").agg(
        F.sum(F.col("score") * F.col("e")).alias("weighted_sum"),
        F.sum("e").alias("weight_sum"))
    return sums.select("candidate_number",
                       exact_ratio(F.col("weighted_sum"), F.col("weight_sum")).alias("weighted_score"),
                       "weighted_sum", "weight_sum")


def score_items(rated: DataFrame) -> DataFrame:
    """Weighted and plain means, rater count and extremes per candidate, before ranking.

    Among raters tied for an extreme, the smallest email is reported. The exact
    sums behind both means come last; ranks compare these, not the means.
    """
    agg = rated.groupBy("candidate_number", "candidate_group").agg(
        F.sum(F.col("score") * F.col("e")).alias("_ws"),
        F.sum("e").alias("_w"),
        F.sum("score").alias("score_sum"),
        F.avg("score").alias("unweighted_score"),
        F.count(F.lit(1)).alias("num_raters"),
        F.min(F.struct("score", "rater_email")).alias("_low"),
        F.min(F.struct((-F.col("score")).alias("neg"), "rater_email")).alias("_high"),
    )
    return agg.select(
        "candidate_number", "candidate_group",
        exact_ratio(F.col("_ws"), F.col("_w")).alias("weighted_score"),
        "unweighted_score", "num_raters",
        F.col("_low.score").alias("lowest_score"), F.col("_low.rater_email").alias("lowest_rater"),
        (-F.col("_high.neg")).alias("highest_score"),
        F.col("_high.rater_email").alias("highest_rater"),
        F.col("_ws").alias("weighted_sum"), F.col("_w").alias("weight_sum"), "score_sum",
    )


def weighted_means(clean: DataFrame, weights: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each candidate's weighted score under several weights at once, with the exact sums behind each.

    ``weights`` has a column for each of ``names`` per rater and group. The ratings
    are joined and aggregated once, however many weights there are.
    """
    rated = clean.join(weights, ["rater_email", "candidate_group"])
    sums = rated.groupBy("candidate_number", "candidate_group").agg(
        *[F.sum(F.col("score") * F.col(name)).alias(f"weighted_sum_{name}") for name in names],
        *[F.sum(name).alias(f"weight_sum_{name}") for name in names])
    return sums.select("*", *[exact_ratio(F.col(f"weighted_sum_{name}"), F.col(f"weight_sum_{name}")).alias(f"weighted_score_{name}")
                              for name in names])


def weighted_mean_group_matched(clean: DataFrame, weights: DataFrame) -> DataFrame:
    """Each rating weighted by its rater's weight for that candidate's own group."""
    rated = clean.join(weights.select("rater_email", "candidate_group", "weight_hundredths"),
                       ["rater_email", "candidate_group"])
    sums = rated.groupBy("candidate_number", "candidate_group").agg(
        F.sum(F.col("score") * F.col("weight_hundredths")).alias("weighted_sum"),
        F.sum("weight_hundredths").alias("weight_sum"))
    return sums.select("candidate_number", "candidate_group",
                       exact_ratio(F.col("weighted_sum"), F.col("weight_sum")).alias("weighted_score"),
                       "weighted_sum", "weight_sum")


def extreme_ratings(clean: DataFrame) -> DataFrame:
    """Every cleaned rating equal to its candidate's minimum or maximum score.

    The per-candidate range is a small aggregate joined back to the ratings. The
    ratings of a popular candidate are not shuffled for it.
    """
    ranges = clean.groupBy("candidate_number").agg(
        F.min("score").alias("_min"), F.max("score").alias("_max"), F.count("*").alias("_ratings"))
    joined = join_lookup(clean, ranges, "candidate_number", "_ratings")
    hit = (F.col("score") == F.col("_min")) | (F.col("score") == F.col("_max"))
    return joined.filter(hit).select(
        "rater_email", "candidate_number", "score",
        (F.col("score") == F.col("_min")).alias("is_lowest"),
        (F.col("score") == F.col("_max")).alias("is_highest"))


def candidate_extremes(clean: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Lowest and highest score per candidate and every rater who gave each.

    Lists are sorted by email. With ``names`` (member_email, member_name) the
    parallel name lists ``lowest_names`` and ``highest_names`` are added.
    """
    ext = extreme_ratings(clean)
    if names is not None:
        ext = ext.join(names.select(F.col("member_email").alias("rater_email"), "member_name"),
                       "rater_email", "left")
    else:
        ext = ext.withColumn("member_name", F.lit(None).cast("string"))
    fields = ("member_name", "score", "is_lowest", "is_highest")
    lists = ordered_lists(ext, "candidate_number", ["rater_email"], fields, "_rated").select(
        "candidate_number", F.array_min("_rated.score").alias("lowest_score"),
        F.array_max("_rated.score").alias("highest_score"),
        F.filter("_rated", lambda rated: rated["is_lowest"]).alias("_low"),
        F.filter("_rated", lambda rated: rated["is_highest"]).alias("_high"))
    return lists.select(
        "candidate_number", "lowest_score",
        F.col("_low.rater_email").alias("lowest_raters"),
        F.col("_low.member_name").alias("lowest_names"),
        "highest_score",
        F.col("_high.rater_email").alias("highest_raters"),
        F.col("_high.member_name").alias("highest_names"),
    )


def candidate_controversy(clean: DataFrame) -> DataFrame:
    """Sample standard deviation of each candidate's cleaned scores."""
    return clean.groupBy("candidate_number").agg(
        F.stddev_samp("score").alias("score_stddev"),
        F.count(F.lit(1)).alias("num_raters"),
        F.avg("score").alias("unweighted_score"),
    )


def raw_candidate_reach(forms: DataFrame) -> DataFrame:
    """Per candidate number on the forms: distinct responses and distinct exact emails.

    Copies collapse in a first aggregate on (candidate, email, response) and
    responses in a second on (candidate, email); every aggregate combines
    map-side before its shuffle, so neither a popular candidate nor a pair
    delivered many times lands whole in one task.
    """
    per_pair = (forms.select("candidate_number", "rater_email", "response_id").distinct()
                .groupBy("candidate_number", "rater_email")
                .agg(F.count(F.lit(1)).alias("_responses")))
    return per_pair.groupBy("candidate_number").agg(
        F.sum("_responses").alias("raw_responses"),
        F.count("rater_email").alias("raw_emails"))


def candidate_rater_count(clean: DataFrame, forms: DataFrame) -> DataFrame:
    """Distinct cleaned raters next to raw responses and raw emails, per candidate."""
    cleaned = clean.groupBy("candidate_number").agg(
        F.count_distinct("rater_email").alias("num_raters"))
    return cleaned.join(raw_candidate_reach(forms), "candidate_number", "left").select(
        "candidate_number", F.col("num_raters").cast("long"),
        F.coalesce(F.col("raw_responses"), F.lit(0)).cast("long").alias("raw_responses"),
        F.coalesce(F.col("raw_emails"), F.lit(0)).cast("long").alias("raw_emails"))


def approx_candidate_rater_count(forms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct exact emails per candidate on raw forms."""
    return forms.filter(F.col("candidate_number").isNotNull()).groupBy("candidate_number").agg(
        F.approx_count_distinct("rater_email", rsd).cast("double").alias("estimated_raters"))


def candidate_rater_list(clean: DataFrame, names: DataFrame) -> DataFrame:
    """Everyone who rated each candidate, sorted by email, with parallel names."""
    named = clean.select("candidate_number", "rater_email").join(
        names.select(F.col("member_email").alias("rater_email"), "member_name"),
        "rater_email", "left")
    return ordered_lists(named, "candidate_number", ["rater_email"], ["member_name"], "_l").select(
        "candidate_number", F.col("_l.rater_email").alias("raters"),
        F.col("_l.member_name").alias("names"), F.size("_l").cast("long").alias("num_raters"))
