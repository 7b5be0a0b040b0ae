"""Roster soundness and the key checks between forms and rosters.

A roster key is *sound* when every row carrying it is identical (null equal
to null); a candidate also needs a non-null group. Only sound keys resolve.
Soundness is one aggregate per key: the minimum and maximum of the whole row
as a struct coincide exactly when all the rows are equal, because struct
ordering is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _versions(df: DataFrame, key: str) -> DataFrame:
    """Per key: rows carrying it, and the smallest and largest whole row."""
    values = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in values])
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    ).withColumn("identical", F.col("_lo").eqNullSafe(F.col("_hi")))


def member_versions(members: DataFrame) -> DataFrame:
    """member_email, copies, identical, member_name (null when conflicting)."""
    v = _versions(members.select("member_email", "member_name", "class_year"), "member_email")
    return v.select(
        "member_email",
        "copies",
        "identical",
        F.when(F.col("identical"), F.col("_lo.member_name")).alias("member_name"),
    )


def candidate_versions(candidates: DataFrame) -> DataFrame:
    """candidate_number, copies, identical, sound, and the sound row's values."""
    v = _versions(candidates.select("candidate_number", "candidate_name", "candidate_group"),
                  "candidate_number")
    sound = F.col("identical") & F.col("_lo.candidate_group").isNotNull()
    return v.select(
        "candidate_number",
        "copies",
        "identical",
        sound.alias("sound"),
        F.when(sound, F.col("_lo.candidate_name")).alias("candidate_name"),
        F.when(sound, F.col("_lo.candidate_group")).alias("candidate_group"),
    )


def sound_members(members: DataFrame) -> DataFrame:
    """member_email, member_name of every sound roster email."""
    return (member_versions(members)
            .filter(F.col("identical") & F.col("member_email").isNotNull())
            .select("member_email", "member_name"))


def sound_candidates(candidates: DataFrame) -> DataFrame:
    """candidate_number, candidate_name, candidate_group of every sound candidate."""
    return (candidate_versions(candidates)
            .filter(F.col("sound") & F.col("candidate_number").isNotNull())
            .select("candidate_number", "candidate_name", "candidate_group"))


def duplicate_roster_keys(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keys on two or more roster rows, with how many distinct versions they have."""

    def dupes(df: DataFrame, key: str, table: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in df.columns])
        per_version = df.groupBy(F.col(key).alias("_key"), row.alias("_row")).agg(
            F.count(F.lit(1)).alias("_n"))
        return (per_version.groupBy("_key")
                .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
                .filter(F.col("copies") >= 2)
                .select(F.lit(table).alias("table_name"),
                        F.col("_key").cast("string").alias("key"),
                        F.col("copies").cast("long"),
                        F.col("versions").cast("long")))

    return dupes(members, "member_email", "members").unionByName(
        dupes(candidates, "candidate_number", "candidates"))


# What strict validation looks for, in the order of its report.
CHECKS = ("unknown_rater", "unknown_candidate", "repeated_member", "repeated_candidate", "null_group")


def validate_inputs(forms: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every strict-mode violation as (check, key, occurrences); empty means valid."""
    roster_emails = members.select("member_email").distinct()
    roster_numbers = candidates.select("candidate_number").distinct()

    unknown_rater = (forms.groupBy("rater_email").agg(F.count(F.lit(1)).alias("occurrences"))
                     .join(roster_emails, F.col("rater_email") == F.col("member_email"), "left_anti")
                     .select(F.lit("unknown_rater").alias("check"),
                             F.col("rater_email").alias("key"), "occurrences"))
    unknown_candidate = (forms.groupBy("candidate_number")
                         .agg(F.count(F.lit(1)).alias("occurrences"))
                         .join(roster_numbers, "candidate_number", "left_anti")
                         .select(F.lit("unknown_candidate").alias("check"),
                                 F.col("candidate_number").cast("string").alias("key"),
                                 "occurrences"))
    repeated_member = (members.groupBy("member_email").agg(F.count(F.lit(1)).alias("occurrences"))
                       .filter(F.col("occurrences") > 1)
                       .select(F.lit("repeated_member").alias("check"),
                               F.col("member_email").alias("key"), "occurrences"))
    per_candidate = candidates.groupBy("candidate_number").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("candidate_group").isNull()).alias("_null_groups"))
    repeated_candidate = (per_candidate.filter(F.col("occurrences") > 1)
                          .select(F.lit("repeated_candidate").alias("check"),
                                  F.col("candidate_number").cast("string").alias("key"),
                                  "occurrences"))
    null_group = (per_candidate.filter(F.col("_null_groups") > 0)
                  .select(F.lit("null_group").alias("check"),
                          F.col("candidate_number").cast("string").alias("key"),
                          "occurrences"))
    out = (unknown_rater.unionByName(unknown_candidate).unionByName(repeated_member)
           .unionByName(repeated_candidate).unionByName(null_group))
    return out.select("check", "key", F.col("occurrences").cast("long"))


def _orphans(forms: DataFrame, key: str, roster: DataFrame) -> DataFrame:
    """The forms whose ``key`` is not in ``roster`` (null included).

    The distinct keys are checked first. The forms then meet only the keys that
    are missing, few in a sound session.
    """
    known = roster.toDF("known").distinct()
    missing = forms.select(F.col(key).alias("missing")).distinct().join(known, F.col("missing") == F.col("known"), "left_anti")
    return forms.join(missing, F.col(key).eqNullSafe(F.col("missing")), "left_semi")


def orphan_raters(forms: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct form emails that match no roster email exactly (null included)."""
    return _orphans(forms, "rater_email", members.select("member_email")).groupBy("rater_email").agg(
        F.count_distinct("response_id").alias("responses"),
        F.min("submitted_at").alias("first_submitted_at"),
    )


def orphan_candidates(forms: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct form candidate numbers absent from the candidate roster (null included)."""
    return _orphans(forms, "candidate_number", candidates.select("candidate_number")).groupBy("candidate_number").agg(
        F.count_distinct("response_id").alias("responses"),
        F.count_distinct("rater_email").alias("raters"),
        F.min("submitted_at").alias("first_submitted_at"),
    )


def inactive_members(members: DataFrame, clean: DataFrame) -> DataFrame:
    """Roster emails without any cleaned rating."""
    active = clean.select(F.col("rater_email").alias("member_email")).distinct()
    return (member_versions(members)
            .join(active, "member_email", "left_anti")
            .select("member_email", "member_name", (~F.col("identical")).alias("conflicting")))


def unrated_candidates(forms: DataFrame, candidates: DataFrame, clean: DataFrame) -> DataFrame:
    """Roster candidates absent from the report because nothing of theirs survived cleaning."""
    rated = clean.select("candidate_number").distinct()
    missing = candidate_versions(candidates).join(rated, "candidate_number", "left_anti")
    responses = (forms.join(missing.select("candidate_number"), "candidate_number", "left_semi")
                 .groupBy("candidate_number")
                 .agg(F.count_distinct("response_id").alias("responses")))
    return (missing.join(responses, "candidate_number", "left")
            .select("candidate_number", "candidate_name", "candidate_group",
                    F.when(F.col("sound"), "no_ratings").otherwise("unsound").alias("reason"),
                    F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses")))
