"""The scoring pipeline as one set of lazy, shared DataFrames.

``ScoredSession`` wires the operators together once: every stage is a
cached property, so the item report, the rater report and every diagnostic
built from one session reuse the same plan fragments (and Spark reuses the
same shuffle output within one query).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.functions.weights import DEFAULT_SCHEDULE
from equirank.operators import bias, cleaning, ranking, rosters, scoring
from equirank.runtime import materialize

BASELINES = ("rater_shares", "pooled")
WEIGHT_SCOPES = ("summed", "group")


class ScoredSession:
    """Cleaned ratings of one session and everything derived from them.

    ``baseline`` picks the mean of rater shares (default) or the pooled share
    of all ratings; ``weight_scope`` picks the rater's weight summed over the
    groups rated (default) or the weight for the candidate's own group.
    The cleaned ratings, the per-(rater, group) deviations and the per-candidate
    scores are each written once as tables in the shared folder
    (``write_clean=False`` keeps the cleaned ratings lazy): every later stage
    then scans a compact table instead of re-deriving it, and a lost
    executor re-reads rather than recomputes.
    """

    def __init__(self, forms: DataFrame, members: DataFrame, candidates: DataFrame,
                 schedule: Sequence[tuple[float, float]] = DEFAULT_SCHEDULE,
                 above_last: float | None = None, baseline: str = "rater_shares",
                 weight_scope: str = "summed", clean: DataFrame | None = None,
                 write_clean: bool = True, deviation: DataFrame | None = None):
        if baseline not in BASELINES:
            raise ValueError(f"baseline must be one of {BASELINES}")
        if weight_scope not in WEIGHT_SCOPES:
            raise ValueError(f"weight_scope must be one of {WEIGHT_SCOPES}")
        self.forms = forms
        self.members = members
        self.candidates = candidates
        self.schedule = tuple(schedule)
        self.above_last = above_last
        self.baseline_kind = baseline
        self.weight_scope = weight_scope
        self._clean = clean
        self._deviation = deviation
        self.write_clean = write_clean

    def with_schedule(self, schedule, above_last=None) -> "ScoredSession":
        """The same session weighted by another schedule, sharing cleaning and deviations."""
        return ScoredSession(self.forms, self.members, self.candidates, schedule, above_last,
                             self.baseline_kind, self.weight_scope, clean=self.clean,
                             deviation=self.deviation)

    def variant(self, baseline: str | None = None, weight_scope: str | None = None):
        """The same session with another baseline or weight scope; deviations are shared if the baseline stays."""
        same = baseline in (None, self.baseline_kind)
        return ScoredSession(self.forms, self.members, self.candidates, self.schedule,
                             self.above_last, baseline or self.baseline_kind,
                             weight_scope or self.weight_scope, clean=self.clean,
                             deviation=self.deviation if same else None)

    @cached_property
    def clean(self) -> DataFrame:
        """The cleaned ratings; with ``write_clean`` written once as a table and re-read,
        so every report of one job shares a single cleaning pass."""
        if self._clean is not None:
            return self._clean
        clean = cleaning.clean_ratings(self.forms, self.members, self.candidates)
        return materialize(clean, "clean_ratings") if self.write_clean else clean

    @cached_property
    def sound_members(self) -> DataFrame:
        return rosters.sound_members(self.members)

    @cached_property
    def sound_candidates(self) -> DataFrame:
        return rosters.sound_candidates(self.candidates)

    @cached_property
    def distribution(self) -> DataFrame:
        return bias.score_distribution(self.clean)

    @cached_property
    def baseline(self) -> DataFrame:
        if self.baseline_kind == "pooled":
            return bias.pooled_baseline(self.clean).select("candidate_group", "score", "baseline")
        return bias.group_baseline(self.distribution)

    @cached_property
    def deviation(self) -> DataFrame:
        """Deviation and num_ratings per (rater, group), written once; weights of any
        schedule are a projection of this table."""
        if self._deviation is not None:
            return self._deviation
        return materialize(bias.rater_deviation(self.distribution, self.baseline),
                           "rater_deviation")

    @cached_property
    def weights(self) -> DataFrame:
        return bias.rater_weights(self.deviation, self.schedule, self.above_last)

    @cached_property
    def effective(self) -> DataFrame:
        return bias.effective_rater_weight(self.weights)

    @cached_property
    def group_weights(self) -> DataFrame:
        """The weight ``e``, in hundredths, of each rater's ratings in each group they rated."""
        hundredths = F.col("weight_hundredths")
        if self.weight_scope == "summed":
            hundredths = F.sum(hundredths).over(Window.partitionBy("rater_email"))
        return self.weights.select("rater_email", "candidate_group", hundredths.alias("e"))

    @cached_property
    def rated(self) -> DataFrame:
        """Cleaned ratings with the weight ``e`` each one carries, in hundredths."""
        if self.weight_scope == "group":
            return self.clean.join(self.group_weights, ["rater_email", "candidate_group"])
        return scoring.weighted_ratings(self.clean, self.effective)

    @cached_property
    def rater_means(self) -> DataFrame:
        return bias.rater_mean(self.clean)

    @cached_property
    def scores(self) -> DataFrame:
        """Per-candidate scores, written once as a table in the shared folder.

        Ranking reads this candidate-sized table several times; writing it
        cuts the lineage back to the ratings, so each read is a scan.
        """
        return materialize(scoring.score_items(self.rated), "score_items")

    @cached_property
    def ranks(self) -> DataFrame:
        return ranking.rank_items(self.scores)

    @cached_property
    def rater_report(self) -> DataFrame:
        return bias.rater_report(self.distribution, self.weights, self.rater_means)

    def item_report(self) -> DataFrame:
        """Scores, ranks, the candidate's name, and extremes named by member name."""
        names = self.sound_members.select("member_email", "member_name")
        low = names.select(F.col("member_email").alias("lowest_rater"),
                           F.col("member_name").alias("_low_name"))
        high = names.select(F.col("member_email").alias("highest_rater"),
                            F.col("member_name").alias("_high_name"))
        ranks = self.ranks.drop("candidate_group", "weighted_score", "unweighted_score")
        cands = self.sound_candidates.select("candidate_number", "candidate_name")
        out = (self.scores.join(ranks, "candidate_number")
               .join(cands, "candidate_number", "left")
               .join(low, "lowest_rater", "left")
               .join(high, "highest_rater", "left"))
        return out.select(
            "candidate_number", "weighted_score", "candidate_name", "candidate_group",
            "num_raters", "unweighted_score", F.col("_low_name").alias("lowest_rater"),
            "lowest_score", F.col("_high_name").alias("highest_rater"), "highest_score",
            "rank", "unweighted_rank", "rank_diff", "percentile", "rank_by_group",
            "percentile_by_group", "unweighted_rank_by_group", "rank_diff_by_group")

    def summary_overall(self) -> DataFrame:
        return self.scores.agg(
            F.count(F.lit(1)).alias("candidates"),
            F.coalesce(F.sum("num_raters"), F.lit(0)).alias("ratings"),
            F.avg("weighted_score").alias("mean_weighted"),
            F.avg("unweighted_score").alias("mean_unweighted"),
        ).select(F.col("candidates").cast("long"), F.col("ratings").cast("long"),
                 "mean_weighted", "mean_unweighted")

    def summary_by_group(self) -> DataFrame:
        return self.scores.groupBy("candidate_group").agg(
            F.count(F.lit(1)).alias("candidates"),
            F.sum("num_raters").alias("ratings"),
            F.avg("weighted_score").alias("mean_weighted"),
            F.avg("unweighted_score").alias("mean_unweighted"),
        ).select("candidate_group", F.col("candidates").cast("long"),
                 F.col("ratings").cast("long"), "mean_weighted", "mean_unweighted")


def rank_change_report(session: ScoredSession, base: ScoredSession,
                       with_percentiles: bool = False) -> DataFrame:
    """Ranks of ``session``'s weighted score next to the rank under ``base``'s weights.

    Both sessions have the same cleaned ratings. These are joined with the weights
    of both and summed up once, and all rankings run in one stacked pass.
    """
    pct = with_percentiles
    both = session.group_weights.withColumnRenamed("e", "e0").join(
        base.group_weights.withColumnRenamed("e", "e1"), ["rater_email", "candidate_group"])
    scores = materialize(scoring.weighted_means(session.clean, both, ["e0", "e1"]), "compared_scores")
    new, old = ("weighted_sum_e0", "weight_sum_e0"), ("weighted_sum_e1", "weight_sum_e1")
    out = ranking.rank_columns(scores, "candidate_number", [
        ranking.RankSpec("weighted_score_e0", None, "rank", "percentile" if pct else None, new),
        ranking.RankSpec("weighted_score_e0", "candidate_group", "rank_by_group",
                         "percentile_by_group" if pct else None, new),
        ranking.RankSpec("weighted_score_e1", None, "_base_rank", fraction=old),
    ])
    out = out.withColumn("rank_change", (F.col("_base_rank") - F.col("rank")).cast("long"))
    cols = ["candidate_number", "candidate_group", F.col("weighted_score_e0").alias("weighted_score"), "rank"]
    if with_percentiles:
        cols += ["percentile", "rank_by_group", "percentile_by_group"]
    else:
        cols += ["rank_by_group"]
    return out.select(*cols, "rank_change")


def calibrated_schedule(session: ScoredSession, quantile_weights, exact: bool = True):
    """Cutoffs at the deviation quantiles, as (quantile, cutoff, weight) rows."""
    qs = [q for q, _ in quantile_weights]
    if exact:
        values = ranking.exact_quantiles(session.deviation, "deviation", qs)
        table = session.deviation.sparkSession.createDataFrame(
            [(float(q), float(w)) for q, w in quantile_weights], "quantile double, weight double")
        return values.join(F.broadcast(table), "quantile").select(
            "quantile", F.col("value").alias("cutoff"), "weight")
    return bias.calibrate_cutoffs_approx(session.deviation, quantile_weights)


def schedule_rows(cutoffs: DataFrame) -> list[tuple[float, float]]:
    """The derived schedule (a handful of rows) as (cutoff, weight) in quantile order."""
    rows = cutoffs.orderBy("quantile").collect()
    return [(float(r["cutoff"]), float(r["weight"])) for r in rows]
