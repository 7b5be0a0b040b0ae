"""Discussion votes and the blended final score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.operators.ranking import RankSpec, rank_columns
from equirank.operators.scoring import WEIGHTED_FRACTION

VALID_VOTES = (-1, 0, 1)


def vote_summary(votes: DataFrame) -> DataFrame:
    """Per candidate: votes for, neutral, against, invalid, and the mean valid vote.

    Repeated deliveries of a vote_id are identical rows and count once.
    """
    distinct = votes.dropDuplicates(["vote_id"])
    valid = F.col("vote").isin(*VALID_VOTES)
    return distinct.groupBy("candidate_number").agg(
        F.count_if(F.col("vote") == 1).alias("votes_for"),
        F.count_if(F.col("vote") == 0).alias("votes_neutral"),
        F.count_if(F.col("vote") == -1).alias("votes_against"),
        F.count_if(F.col("vote").isNull() | ~valid).alias("invalid"),
        F.avg(F.when(valid, F.col("vote"))).alias("mean_vote"),
    )


def voter_conflicts(votes: DataFrame) -> DataFrame:
    """Voters who cast different valid votes on the same candidate.

    Every valid vote counts in the tally, so a voter who changed their mind
    weighs twice; this lists them per (candidate, exact voter email) with
    their votes, distinct values and the first and last vote by cast time.
    """
    valid = votes.dropDuplicates(["vote_id"]).filter(F.col("vote").isin(*VALID_VOTES))
    order = F.struct("cast_at", "vote_id", "vote")
    per_voter = valid.groupBy("candidate_number", "voter_email").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_distinct("vote").alias("distinct_votes"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"))
    return per_voter.filter(F.col("distinct_votes") > 1).select(
        "candidate_number", "voter_email", F.col("votes").cast("long"),
        F.col("distinct_votes").cast("long"), F.col("_first.vote").alias("first_vote"),
        F.col("_last.vote").alias("last_vote"))


def blend_final_score(scores: DataFrame, summary: DataFrame,
                      rating_weight: float = 2.0 / 3.0, vote_weight: float = 1.0 / 3.0,
                      low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Blend the normalized weighted score with the normalized mean vote.

    Both parts are scaled to [0, 1] by their nominal range and not clamped;
    a candidate without a valid vote gets a null final score.
    """
    joined = scores.select("candidate_number", "candidate_group", "weighted_score", *WEIGHTED_FRACTION).join(
        summary.select("candidate_number", "mean_vote"), "candidate_number", "left")
    rating_part = (F.col("weighted_score") - F.lit(low)) / F.lit(high - low)
    vote_part = (F.col("mean_vote") + F.lit(1.0)) / F.lit(2.0)
    return joined.select(
        "candidate_number", "candidate_group", "weighted_score", "mean_vote",
        rating_part.alias("rating_part"), vote_part.alias("vote_part"),
        (F.lit(rating_weight) * rating_part + F.lit(vote_weight) * vote_part).alias("final_score"), *WEIGHTED_FRACTION)


def final_standing(blend: DataFrame, tie_decimals: int = 12) -> DataFrame:
    """Rank candidates with a final score by it, overall and within their group.

    Scores equal to ``tie_decimals`` places are ties. ``rank`` is the default
    weighted rank among all scored candidates; all three rankings run in one
    stacked pass (candidates without a final score drop out of the final
    rankings only).
    """
    keyed = blend.select("candidate_number", "candidate_group", "final_score", "weighted_score", *WEIGHTED_FRACTION,
                         F.round("final_score", tie_decimals).alias("_key"))
    out = rank_columns(keyed, "candidate_number", [
        RankSpec("_key", None, "final_rank", "final_percentile"),
        RankSpec("_key", "candidate_group", "final_rank_by_group"),
        RankSpec("weighted_score", None, "rank", fraction=WEIGHTED_FRACTION),
    ])
    return out.filter(F.col("final_score").isNotNull()).select(
        "candidate_number", "candidate_group", "final_score", "final_rank", "final_rank_by_group",
        "final_percentile", "rank")
