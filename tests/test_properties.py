"""Laws the results obey on the session tables."""

from pyspark.sql import functions as F

from equirank.operators import cleaning
from equirank.plans import jobs
from equirank.plans.pipeline import ScoredSession
from equirank.sources.tables import load_session


def test_shares_and_baselines_sum_to_one(spark, small_dir):
    dist = jobs.score_distribution(spark, small_dir)
    sums = dist.groupBy("rater_email", "candidate_group").agg(F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    base = jobs.group_baseline(spark, small_dir).groupBy("candidate_group").agg(
        F.sum("baseline").alias("s"))
    assert base.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_deviation_in_range(spark, small_dir):
    dev = jobs.rater_deviation(spark, small_dir)
    assert dev.filter((F.col("deviation") < 0) | (F.col("deviation") > 2)).count() == 0


def test_weighted_mean_between_extremes(spark, small_dir):
    s = jobs.score_items(spark, small_dir)
    bad = s.filter((F.col("weighted_score") < F.col("lowest_score") - 1e-12)
                   | (F.col("weighted_score") > F.col("highest_score") + 1e-12))
    assert bad.count() == 0


def test_cleaning_is_idempotent_and_order_free(spark, small_dir):
    s = load_session(spark, small_dir)
    clean = cleaning.clean_ratings(s.forms, s.members, s.candidates)
    shuffled = s.forms.repartition(7).orderBy(F.rand(3))
    again = cleaning.clean_ratings(shuffled, s.members, s.candidates)
    assert clean.exceptAll(again).count() == 0 and again.exceptAll(clean).count() == 0
    forms_like = clean.select("response_id", "submitted_at",
                              F.col("submitted_at").alias("received_at"), "rater_email",
                              "candidate_number", "score", F.lit(1).alias("form_round"),
                              F.lit(None).cast("string").alias("notes"))
    twice = cleaning.clean_ratings(forms_like, s.members, s.candidates)
    assert twice.exceptAll(clean).count() == 0 and clean.exceptAll(twice).count() == 0


def test_audit_adds_up(spark, small_dir):
    a = jobs.cleaning_audit(spark, small_dir).first()
    assert a["rows_read"] == (a["repeated_deliveries"] + a["quarantined"] + a["incomplete"]
                              + a["superseded"] + a["kept"])


def test_repeated_delivery_does_not_change_report(spark, small_dir):
    s = load_session(spark, small_dir)
    base = ScoredSession(s.forms, s.members, s.candidates).ranks
    doubled = ScoredSession(s.forms.unionByName(s.forms.sample(0.3, seed=5)), s.members,
                            s.candidates).ranks
    assert base.exceptAll(doubled).count() == 0 and doubled.exceptAll(base).count() == 0


def test_equal_weights_give_plain_mean(spark, small_dir):
    s = load_session(spark, small_dir)
    flat = ScoredSession(s.forms, s.members, s.candidates, schedule=((2.0, 1.0),)).variant(
        weight_scope="group")
    scores = flat.scores
    assert scores.filter(F.abs(F.col("weighted_score") - F.col("unweighted_score")) > 1e-12
                         ).count() == 0


def test_unknown_rater_never_affects_candidates(spark, small_dir):
    s = load_session(spark, small_dir)
    base = ScoredSession(s.forms, s.members, s.candidates).ranks
    # Made-up responses from an email that is on no roster.
    intruder = (s.forms.limit(50)
                .withColumn("rater_email", F.lit("nobody@invalid.example"))
                .withColumn("response_id", F.col("response_id") + F.lit(10 ** 15))
                .withColumn("score", F.lit(1).cast("long")))
    polluted = ScoredSession(s.forms.unionByName(intruder), s.members, s.candidates).ranks
    assert base.exceptAll(polluted).count() == 0 and polluted.exceptAll(base).count() == 0
