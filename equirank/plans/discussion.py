"""The sheet that is read out when candidates are discussed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.operators.lists import ordered_lists
from equirank.operators.scoring import candidate_rater_list
from equirank.plans.pipeline import ScoredSession

REPORT_COLUMNS = ("candidate_number", "candidate_name", "candidate_group", "rank", "weighted_score", "unweighted_score",
                  "lowest_rater", "lowest_score", "highest_rater", "highest_score")


def member_comments(forms: DataFrame, names: DataFrame) -> DataFrame:
    """Per candidate number, the ``comments`` that members left on their forms, in order of submission.

    ``names`` has the sound members. A note of white space alone is no comment. A
    response counts once, and also if it has no score or a later one replaced it.
    """
    written = forms.where(F.col("notes").rlike("[^ \t\r\n]") & F.col("candidate_number").isNotNull())
    named = written.dropDuplicates(["response_id"]).join(
        names.select(F.col("member_email").alias("rater_email"), "member_name"), "rater_email")
    fields = ["member_name", "score", F.col("notes").alias("note")]
    lists = ordered_lists(named, "candidate_number", ["submitted_at", "response_id"], fields, "_written")
    return lists.select("candidate_number", F.transform(
        "_written", lambda one: F.struct(*[one[name].alias(name) for name in ("member_name", "score", "note")])).alias("comments"))


def discussion_sheet(session: ScoredSession) -> DataFrame:
    """Every reported candidate's scores, rank and extremes, the names of all its raters, and all comments on it."""
    raters = candidate_rater_list(session.clean, session.sound_members).select("candidate_number", "names")
    comments = member_comments(session.forms, session.sound_members)
    none = F.array().cast("array<struct<member_name:string,score:bigint,note:string>>")
    return (session.item_report().select(*REPORT_COLUMNS).join(raters, "candidate_number")
            .join(comments, "candidate_number", "left").withColumn("comments", F.coalesce("comments", none)))
