"""Recover responses whose rater email was only typed differently from the roster.

An email typed in capitals or with white space around it resolves to no member,
so its response is set aside. Where exactly one member can be meant, the
response is given that member's email.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equirank.operators.cleaning import FORM_COLUMNS, LATEST_ORDER, PAIR
from equirank.operators.rosters import member_versions, sound_candidates


def plain_email(email: Column) -> Column:
    """The email without outer spaces, tabs and line breaks, its letters A to Z in lower case."""
    return F.translate(F.btrim(email, F.lit(" \t\r\n")), ascii_uppercase, ascii_lowercase)


def email_matches(forms: DataFrame, members: DataFrame) -> DataFrame:
    """``typed_email`` and ``matched_email`` for every email on the forms that no sound member has.

    ``matched_email`` is null unless exactly one roster email is the same in plain
    form, and its entry is sound.
    """
    roster = member_versions(members).where("member_email is not null")
    plain = roster.groupBy(plain_email(F.col("member_email")).alias("plain")).agg(
        F.count("*").alias("emails"), F.max("member_email").alias("matched_email"), F.bool_and("identical").alias("sound"))
    typed = forms.where("rater_email is not null").select(F.col("rater_email").alias("typed_email")).distinct()
    sound = roster.where("identical").select(F.col("member_email").alias("typed_email"))
    unknown = typed.join(sound, "typed_email", "left_anti").withColumn("plain", plain_email(F.col("typed_email")))
    return unknown.join(plain.where("emails = 1 and sound"), "plain", "left").select("typed_email", "matched_email")


def repair_forms(forms: DataFrame, members: DataFrame) -> DataFrame:
    """All forms, each with its member's email where one matches.

    ``typed_email`` is added: the email as delivered where no sound member has it, else null.
    """
    matches = email_matches(forms, members)
    return (forms.select(*FORM_COLUMNS).join(matches, F.col("rater_email") == F.col("typed_email"), "left")
            .withColumn("rater_email", F.coalesce("matched_email", "rater_email"))
            .select(*FORM_COLUMNS, "typed_email"))


def repair_outcomes(repaired: DataFrame, candidates: DataFrame) -> DataFrame:
    """What became of each response whose email no sound member has, from the result of ``repair_forms``.

    ``outcome`` is ``unmatched``, ``dropped`` (no score or no sound candidate),
    ``counted`` (now the rater's rating of the candidate) or ``superseded`` by
    another response. ``previous_score`` is the score that a counted one replaced.
    """
    matched = F.col("rater_email") != F.col("typed_email")
    response = F.struct(*LATEST_ORDER, "score")
    ratings = repaired.where("score is not null and candidate_number is not null").groupBy(*PAIR).agg(
        F.max(response).alias("now"), F.max(F.when(F.col("typed_email").isNull(), response)).alias("before"),
        F.bool_or(matched).alias("touched")).where("touched")
    sound = sound_candidates(candidates).select("candidate_number", F.lit(True).alias("sound"))
    listed = (repaired.where("typed_email is not null").drop("notes").dropDuplicates(["response_id"])
              .join(ratings, list(PAIR), "left").join(sound, "candidate_number", "left"))
    outcome = (F.when(~matched, "unmatched")
               .when(F.col("score").isNull() | F.col("sound").isNull(), "dropped")
               .when(F.col("now.response_id") == F.col("response_id"), "counted").otherwise("superseded"))
    return listed.withColumn("outcome", outcome).select(
        "response_id", F.col("typed_email").alias("rater_email"), F.when(matched, F.col("rater_email")).alias("matched_email"),
        "candidate_number", "score", "outcome",
        F.when(F.col("outcome") == "counted", F.col("before.score")).alias("previous_score"))
