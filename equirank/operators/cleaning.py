"""From raw form deliveries to one valid, complete, latest rating per pair.

Whether a response resolves depends only on its (rater_email,
candidate_number), so every response of a pair shares one fate. Cleaning
therefore de-duplicates first, at the pair level, and joins the rosters
afterwards on the smaller result. "Latest" is the largest
(submitted_at, response_id), taken with one ``max`` over a struct, so row
order and repeated deliveries never matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from equirank.operators.rosters import sound_candidates, sound_members
from equirank.runtime import materialize

PAIR = ("rater_email", "candidate_number")
LATEST_ORDER = ("submitted_at", "response_id")
FORM_COLUMNS = ("response_id", "submitted_at", "received_at", "rater_email",
                "candidate_number", "score", "form_round", "notes")
CLEAN_COLUMNS = ("rater_email", "candidate_number", "candidate_group", "score",
                 "submitted_at", "response_id")


def latest_per_key(df: DataFrame, keys, order, payload) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` tuple (ties are copies)."""
    last = F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("_last")
    return df.groupBy(*keys).agg(last).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in (*order, *payload)])


def sound_keys(members: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rater emails that resolve, and the candidate numbers that do with their groups."""
    return (sound_members(members).select(F.col("member_email").alias("rater_email")),
            sound_candidates(candidates).select("candidate_number", "candidate_group"))


def resolve_responses(forms: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """``resolve_against`` the sound entries of both rosters."""
    return resolve_against(forms, *sound_keys(members, candidates))


def resolve_against(forms: DataFrame, raters: DataFrame, groups: DataFrame) -> DataFrame:
    """Forms with ``candidate_group`` of the sound candidate and a quarantine ``reason``.

    ``reason`` is the first failing check of: null_rater, unknown_rater,
    null_candidate, unknown_candidate; null when the response resolves.
    """
    joined = (forms.join(raters.withColumn("_rater_ok", F.lit(True)), "rater_email", "left")
              .join(groups.withColumn("_cand_ok", F.lit(True)), "candidate_number", "left"))
    reason = (F.when(F.col("rater_email").isNull(), "null_rater")
              .when(F.col("_rater_ok").isNull(), "unknown_rater")
              .when(F.col("candidate_number").isNull(), "null_candidate")
              .when(F.col("_cand_ok").isNull(), "unknown_candidate"))
    return joined.withColumn("reason", reason).drop("_rater_ok", "_cand_ok")


def quarantined_forms(forms: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row per response that cannot be resolved against a sound roster entry."""
    failing = resolve_responses(forms, members, candidates).filter(F.col("reason").isNotNull())
    return failing.dropDuplicates(["response_id"]).select(
        "response_id", "reason", "rater_email", "candidate_number", "score", "submitted_at")


def drop_incomplete(forms: DataFrame) -> DataFrame:
    """Raw responses whose rater, candidate and score are all present, as delivered."""
    return forms.filter(F.col("rater_email").isNotNull() & F.col("candidate_number").isNotNull()
                        & F.col("score").isNotNull())


def dedup_keep_last(forms: DataFrame) -> DataFrame:
    """The latest complete response of each exact (rater_email, candidate_number)."""
    payload = [c for c in FORM_COLUMNS if c not in (*PAIR, *LATEST_ORDER)]
    latest = latest_per_key(drop_incomplete(forms), PAIR, LATEST_ORDER, payload)
    return latest.select(*FORM_COLUMNS)


def resolvable(df: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows whose pair resolves, with the sound candidate's group attached."""
    raters, groups = sound_keys(members, candidates)
    return df.join(raters, "rater_email", "left_semi").join(groups, "candidate_number", "inner")


def clean_ratings(forms: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """One valid, complete, latest rating per (rater_email, candidate_number)."""
    latest = latest_per_key(drop_incomplete(forms), PAIR, LATEST_ORDER, ["score"])
    return resolvable(latest, members, candidates).select(*CLEAN_COLUMNS)


def eligible_responses(forms: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Resolvable responses with a score, copies collapsed, group attached."""
    distinct = drop_incomplete(forms).dropDuplicates(["response_id"])
    return resolvable(distinct, members, candidates)


def read_sound_keys(members: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sound_keys``, written once for a job that looks up several batches in them."""
    raters, groups = sound_keys(members, candidates)
    return materialize(raters, "sound_raters"), materialize(groups, "sound_candidates")


def scored_against(forms: DataFrame, raters: DataFrame, groups: DataFrame) -> DataFrame:
    """Resolvable responses with a score, group attached, copies as delivered.

    The raters come last: rows are then dealt out by rater, so the latest of each
    pair is found without another shuffle, and a popular candidate's are spread.
    """
    return drop_incomplete(forms).join(groups, "candidate_number").join(raters, "rater_email")


def _checked_pairs(forms: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row per pair: its deliveries and responses, its latest scored one, and whether it is ``ok`` with both rosters.

    The rosters are joined first, the raters last. Rows are then dealt out by
    rater, so copies are collapsed per (pair, response_id), and responses per
    pair, where they lie. The ratings are also written rater by rater, which
    keeps them and every later sum per rater small. Responses without a rater
    are never ``ok``; each has its own row, so that they do not meet in one task.
    """
    raters, groups = sound_keys(members, candidates)
    checked = (forms.select(F.col("rater_email").isNotNull().alias("_named"),
                            F.coalesce("rater_email", F.col("response_id").cast("string")).alias("rater_email"),
                            "candidate_number", *LATEST_ORDER, "score")
               .join(groups.withColumn("_cand_ok", F.lit(True)), "candidate_number", "left")
               .join(raters.withColumn("_rater_ok", F.lit(True)), "rater_email", "left")
               .withColumn("ok", F.col("_named") & F.col("_rater_ok").isNotNull() & F.col("_cand_ok").isNotNull()))
    pair, order = (*PAIR, "_named", "candidate_group", "ok"), F.struct(*LATEST_ORDER, "score")
    per_response = checked.groupBy(*pair, "response_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.when(F.col("score").isNotNull(), order)).alias("given"))
    return per_response.groupBy(*pair).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("responses"), F.count("given").alias("scored"),
        F.max("given").alias("latest"))


def _audit_columns() -> list[Column]:
    """What cleaning removed, over ``_checked_pairs``; the counts add up to rows_read."""
    ok, scored = F.col("ok"), F.col("scored")
    counts = {
        "rows_read": F.sum("rows"),
        "repeated_deliveries": F.sum(F.col("rows") - F.col("responses")),
        "quarantined": F.sum(F.when(~ok, F.col("responses")).otherwise(0)),
        "incomplete": F.sum(F.when(ok, F.col("responses") - scored).otherwise(0)),
        "superseded": F.sum(F.when(ok & (scored > 0), scored - 1).otherwise(0)),
        "kept": F.count_if(ok & (scored > 0)),
    }
    return [F.coalesce(count, F.lit(0)).cast("long").alias(name) for name, count in counts.items()]


def cleaning_audit(forms: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row counting what cleaning removed; the counts add up to rows_read."""
    return _checked_pairs(forms, members, candidates).agg(*_audit_columns())


def clean_and_audit(forms: DataFrame, members: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The written ``clean_ratings`` and their ``cleaning_audit``, from one pass over the forms.

    The counts are taken while the ratings are written, in the stage that writes them.
    """
    seen = Observation()
    latest = [F.col(f"latest.{name}").alias(name) for name in ("score", *LATEST_ORDER)]
    clean = (_checked_pairs(forms, members, candidates).observe(seen, *_audit_columns())
             .where("ok and scored > 0").select(*PAIR, "candidate_group", *latest))
    written = materialize(clean, "clean_ratings")
    counts = seen.get
    return written, forms.sparkSession.createDataFrame(
        [tuple(counts.values())], ", ".join(f"{name} long" for name in counts))


def rescored_pairs(forms: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Resolvable pairs with two or more scored responses: first and final score."""
    order = F.struct("submitted_at", "response_id", "score")
    scored = eligible_responses(forms, members, candidates)
    per_pair = scored.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min(order).alias("_first"),
        F.max(order).alias("_final"),
        F.count_distinct("score").alias("distinct_scores"),
    ).filter(F.col("submissions") >= 2)
    return per_pair.select(
        *PAIR,
        F.col("submissions").cast("long"),
        F.col("_first.score").alias("first_score"),
        F.col("_final.score").alias("final_score"),
        F.col("distinct_scores").cast("long"),
        (F.col("_first.score") != F.col("_final.score")).alias("changed"),
    )


def _minutes_between(start, end):
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(60_000_000)).cast("long")


def late_submissions(forms: DataFrame, rounds: DataFrame) -> DataFrame:
    """Responses submitted after their round closed, with lateness and arrival delay.

    The rounds table holds one row per rating day, so it is broadcast.
    """
    closes = F.broadcast(rounds.select(F.col("round_no").alias("form_round"), "closes_at"))
    late = forms.join(closes, "form_round", "inner").filter(
        F.col("submitted_at") > F.col("closes_at"))
    return late.dropDuplicates(["response_id"]).select(
        "response_id", "form_round", "rater_email", "candidate_number", "submitted_at",
        "closes_at",
        _minutes_between(F.col("closes_at"), F.col("submitted_at")).alias("minutes_late"),
        _minutes_between(F.col("submitted_at"), F.col("received_at")).alias("arrival_delay_minutes"),
    )


def round_submission_summary(forms: DataFrame, rounds: DataFrame, members: DataFrame,
                             candidates: DataFrame) -> DataFrame:
    """Per round: responses, raters, late, incomplete, quarantined and the mean score."""
    resolved = resolve_responses(forms, members, candidates).dropDuplicates(["response_id"])
    closes = F.broadcast(rounds.select(F.col("round_no").alias("form_round"), "closes_at"))
    checked = resolved.join(closes, "form_round", "left")
    quarantined = F.col("reason").isNotNull()
    per_round = checked.groupBy("form_round").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("rater_email").alias("raters"),
        F.count_if(F.col("submitted_at") > F.col("closes_at")).alias("late"),
        F.count_if(F.col("score").isNull()).alias("incomplete"),
        F.count_if(quarantined).alias("quarantined"),
        F.avg(F.when(~quarantined, F.col("score"))).alias("mean_score"),
    )
    out = F.broadcast(rounds.select("round_no", "label")).join(
        per_round, F.col("round_no") == F.col("form_round"), "left")
    return out.select(
        "round_no", "label",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("responses", "raters", "late", "incomplete", "quarantined")],
        "mean_score",
    )


def schema_check(forms: DataFrame, members: DataFrame, candidates: DataFrame,
                 votes: DataFrame, rounds: DataFrame) -> DataFrame:
    """Rows, nulls and out-of-domain values of every input column, one row per column."""
    round_nos = F.broadcast(rounds.select(F.col("round_no").alias("_round"),
                                          F.lit(True).alias("_known_round")).distinct())
    forms_j = forms.join(round_nos, F.col("form_round") == F.col("_round"), "left")
    invalid = {
        ("rating_forms", "score"): ~F.col("score").between(1, 5),
        ("rating_forms", "form_round"): F.col("_known_round").isNull(),
        ("candidates", "candidate_group"): ~F.col("candidate_group").isin("0", "1", "2"),
        ("discussion_votes", "vote"): ~F.col("vote").isin(-1, 0, 1),
    }
    tables = [("rating_forms", forms_j, forms.columns), ("members", members, members.columns),
              ("candidates", candidates, candidates.columns),
              ("discussion_votes", votes, votes.columns)]
    parts = []
    for name, df, columns in tables:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            bad = invalid.get((name, c))
            aggs.append(F.count_if(F.col(c).isNotNull() & bad).alias(f"i_{c}") if bad is not None
                        else F.lit(0).cast("long").alias(f"i_{c}"))
        wide = df.agg(*aggs)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"),
                                   F.col(f"i_{c}").alias("invalid")) for c in columns])
        parts.append(wide.select(F.lit(name).alias("table_name"), "rows",
                                 F.inline(cells)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("rows").cast("long"),
                      F.col("nulls").cast("long"), F.col("invalid").cast("long"))
