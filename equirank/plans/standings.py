"""The standing after each rating day, all days in one pass.

A rating counts from its round on until the rater scores the candidate again.
So every rating carries the rounds that it counts in, and the round becomes part
of the group's and the candidate's key. The scoring operators then work on all
rounds at once, each round apart from the others. Ratings are dealt out by rater
once, and only there set out round by round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.operators import bias, scoring
from equirank.operators.cleaning import LATEST_ORDER, PAIR, latest_per_key, read_sound_keys, scored_against
from equirank.operators.ranking import RankSpec, rank_columns
from equirank.runtime import materialize


def ratings_by_round(forms: DataFrame, members: DataFrame, candidates: DataFrame, rounds: DataFrame) -> DataFrame:
    """The cleaned ratings with the array ``rounds`` of the rounds after which each one stood."""
    numbers = [row["round_no"] for row in rounds.select("round_no").collect()]  # one for each rating day
    scored = scored_against(forms.where("form_round is not null"), *read_sound_keys(members, candidates))
    in_round = latest_per_key(scored, (*PAIR, "candidate_group", "form_round"), LATEST_ORDER, ["score"])
    of_pair = Window.partitionBy(*PAIR).orderBy("form_round")
    latest = F.max(F.struct(*LATEST_ORDER, "score")).over(of_pair)  # a later round can bring an older response
    until = F.lead("form_round").over(of_pair)
    counts = F.filter(F.array(*map(F.lit, numbers)).cast("array<int>"), lambda number: (
        number >= F.col("form_round")) & (F.col("until").isNull() | (number < F.col("until"))))
    return in_round.select(*PAIR, "candidate_group", "form_round", latest.alias("latest"), until.alias("until")).select(
        *PAIR, "candidate_group", F.col("latest.score").alias("score"), counts.alias("rounds"))


def _in_round(name: str):
    return F.struct("round_no", name).alias(name)


def standing_by_round(forms: DataFrame, members: DataFrame, candidates: DataFrame, rounds: DataFrame) -> DataFrame:
    """Scores and ranks after each round, and the places won since the round before.

    ``rank_change`` is null in a candidate's first round.
    """
    clean = ratings_by_round(forms, members, candidates, rounds)
    each_round = clean.withColumn("round_no", F.explode("rounds"))
    shares = bias.score_distribution(each_round.select("rater_email", _in_round("candidate_group"), "score"))
    weights = bias.rater_weights(bias.rater_deviation(shares, bias.group_baseline(shares)))
    effective = bias.effective_rater_weight(weights.withColumn("round_no", F.col("candidate_group.round_no")), "round_no")
    by_rater = effective.groupBy("rater_email").agg(F.map_from_entries(
        F.collect_list(F.struct("round_no", "effective_hundredths"))).alias("effective_hundredths"))  # an entry for each rating day
    rated = scoring.weighted_ratings(clean, by_rater).withColumn("round_no", F.explode("rounds"))
    scores = materialize(
        scoring.score_items(rated.select("rater_email", _in_round("candidate_number"), _in_round("candidate_group"), "score",
                                         F.col("e")[F.col("round_no")].alias("e")))
        .select("candidate_number", "candidate_group", "weighted_score", "num_raters", *scoring.WEIGHTED_FRACTION,
                F.col("candidate_number.round_no").alias("round_no")), "scores_by_round")
    ranked = rank_columns(scores, "candidate_number", [
        RankSpec("weighted_score", "round_no", "rank", fraction=scoring.WEIGHTED_FRACTION),
        RankSpec("weighted_score", "candidate_group", "rank_by_group", fraction=scoring.WEIGHTED_FRACTION)])
    before = F.lag("rank").over(Window.partitionBy("candidate_number").orderBy("round_no"))
    return ranked.select(
        "round_no", "candidate_number.candidate_number", "candidate_group.candidate_group", "num_raters",
        "weighted_score", "rank", "rank_by_group").withColumn("rank_change", before - F.col("rank"))
