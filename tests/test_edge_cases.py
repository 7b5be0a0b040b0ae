"""Edge cases the generated tables do not pin down, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equirank.functions.weights import step_weight_hundredths
from equirank.operators import bias, cleaning, ranking, rosters
from equirank.sources.tables import CANDIDATES, MEMBERS, RATING_FORMS

T0 = dt.datetime(2026, 1, 18, 17, 0, 0)


def forms(spark, rows):
    """rows: (response_id, minute, rater, candidate, score)."""
    full = [(rid, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m), rater, cand,
             score, 1, None) for rid, m, rater, cand, score in rows]
    return spark.createDataFrame(full, RATING_FORMS)


def rosters_for(spark, raters, cands):
    members = spark.createDataFrame([(r, r.upper(), None) for r in raters], MEMBERS)
    candidates = spark.createDataFrame([(c, f"c{c}", g) for c, g in cands], CANDIDATES)
    return members, candidates


def test_later_score_wins(spark):
    f = forms(spark, [(1, 0, "a", 1, 2), (2, 5, "a", 1, 5)])
    m, c = rosters_for(spark, ["a"], [(1, "0")])
    assert [r["score"] for r in cleaning.clean_ratings(f, m, c).collect()] == [5]


def test_later_null_does_not_erase(spark):
    f = forms(spark, [(1, 0, "a", 1, 2), (2, 5, "a", 1, None)])
    m, c = rosters_for(spark, ["a"], [(1, "0")])
    assert [r["score"] for r in cleaning.clean_ratings(f, m, c).collect()] == [2]


def test_equal_submission_time_takes_greater_response_id(spark):
    f = forms(spark, [(7, 0, "a", 1, 2), (3, 0, "a", 1, 4)])
    m, c = rosters_for(spark, ["a"], [(1, "0")])
    assert [r["response_id"] for r in cleaning.clean_ratings(f, m, c).collect()] == [7]


def test_repeated_delivery_counts_once(spark):
    f = forms(spark, [(1, 0, "a", 1, 2), (1, 0, "a", 1, 2), (2, 1, "b", 1, 3)])
    m, c = rosters_for(spark, ["a", "b"], [(1, "0")])
    audit = cleaning.cleaning_audit(f, m, c).first()
    assert audit["rows_read"] == 3 and audit["repeated_deliveries"] == 1 and audit["kept"] == 2


def test_quarantine_reasons_in_order(spark):
    # Made-up emails: an exact roster match, a case variant and a null.
    f = forms(spark, [(1, 0, None, 1, 3), (2, 0, "A", 1, 3), (3, 0, "a", None, 3),
                      (4, 0, "a", 9, 3), (5, 0, "a", 2, 3), (6, 0, "a", 1, 3)])
    m, c = rosters_for(spark, ["a"], [(1, "0"), (2, None)])
    got = {r["response_id"]: r["reason"] for r in cleaning.quarantined_forms(f, m, c).collect()}
    assert got == {1: "null_rater", 2: "unknown_rater", 3: "null_candidate",
                   4: "unknown_candidate", 5: "unknown_candidate"}


def test_conflicting_roster_rows_are_unsound(spark):
    members = spark.createDataFrame([("a", "A", 1), ("a", "A", 1), ("b", "B", 1), ("b", "b", 1),
                                     ("c", None, None), ("c", None, None)], MEMBERS)
    sound = {r["member_email"] for r in rosters.sound_members(members).collect()}
    assert sound == {"a", "c"}
    dup = {r["key"]: r["versions"] for r in
           rosters.duplicate_roster_keys(members, members.sparkSession.createDataFrame(
               [], CANDIDATES)).collect()}
    assert dup == {"a": 1, "b": 2, "c": 1}


def test_step_weight_boundaries(spark):
    df = spark.createDataFrame([(0.5512,), (0.5513,), (1.2798,), (1.2799,), (2.0,)], "d double")
    got = [r[0] for r in df.select(step_weight_hundredths(F.col("d"))).collect()]
    assert got == [100, 90, 45, 30, 30]


def test_one_rater_group_has_zero_deviation(spark):
    f = forms(spark, [(1, 0, "a", 1, 2), (2, 1, "a", 2, 5)])
    m, c = rosters_for(spark, ["a"], [(1, "0"), (2, "0")])
    clean = cleaning.clean_ratings(f, m, c)
    dist = bias.score_distribution(clean)
    dev = bias.rater_deviation(dist, bias.group_baseline(dist)).first()
    assert dev["deviation"] == 0.0
    weights = bias.rater_weights(bias.rater_deviation(dist, bias.group_baseline(dist)))
    assert weights.first()["weight_hundredths"] == 100


def test_published_worked_example_deviations(spark):
    baseline = spark.createDataFrame([("g", s, b) for s, b in
                                      zip(range(1, 6), [.10, .15, .30, .35, .10])],
                                     "candidate_group string, score long, baseline double")
    shares = {"r1": [.15, .10, .35, .15, .20], "r2": [0, 0, .10, .30, .60],
              "r3": [.70, .10, 0, 0, .20], "r4": [.30, .25, .30, .10, .05],
              "r5": [0, .20, .15, .35, .30]}
    rows = [(r, "g", s, 1, v) for r, vals in shares.items() for s, v in enumerate(vals, 1) if v]
    dist = spark.createDataFrame(rows, "rater_email string, candidate_group string, score long, "
                                       "ratings long, share double")
    got = {r["rater_email"]: r["deviation"] for r in bias.rater_deviation(dist, baseline).collect()}
    want = {"r1": 0.45, "r2": 1.00, "r3": 1.40, "r4": 0.60, "r5": 0.50}
    for r, v in want.items():
        assert got[r] == pytest.approx(v, abs=1e-9)


def test_ranks_and_percentiles_with_ties(spark):
    df = spark.createDataFrame([(1, "x", 1.0), (2, "x", 2.0), (3, "x", 2.0), (4, "x", 3.0)],
                               "id long, g string, v double")
    out = ranking.rank_columns(df, "id", [ranking.RankSpec("v", None, "r", "p"),
                                          ranking.RankSpec("v", "g", "rg")])
    got = {r["id"]: (r["r"], r["p"], r["rg"]) for r in out.collect()}
    assert got == {1: (4, .25, 4), 2: (2, .625, 2), 3: (2, .625, 2), 4: (1, 1.0, 1)}


def test_lone_candidate_in_group(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", 3.0), (3, "b", 1.0)],
                               "id long, g string, v double")
    out = ranking.rank_columns(df, "id", [ranking.RankSpec("v", "g", "r", "p")])
    got = {r["id"]: (r["r"], r["p"]) for r in out.collect()}
    assert got[1] == (1, 1.0)


def test_bucketed_ranks_equal_plain_windows(spark):
    from pyspark.sql import Window
    df = spark.range(0, 3000).select(
        F.col("id"), (F.col("id") % 3).cast("string").alias("g"),
        F.round(F.rand(7) * 4 + 1, 2).alias("v"))
    out = ranking.rank_columns(df, "id", [ranking.RankSpec("v", None, "r", "p"),
                                          ranking.RankSpec("v", "g", "rg", "pg")], steps=2)
    plain = df.select(
        "id", F.rank().over(Window.orderBy(F.col("v").desc())).alias("r0"),
        F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).alias("rg0"))
    joined = out.join(plain, "id")
    assert joined.filter((F.col("r") != F.col("r0")) | (F.col("rg") != F.col("rg0"))).count() == 0


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "x double")
    got = {r["quantile"]: r["value"] for r in ranking.exact_quantiles(df, "x", [0.5, 0.9]).collect()}
    assert got[0.5] == 3.0
    assert got[0.9] == pytest.approx(4 + 0.6 * 6)


def test_order_bucket_keeps_order(spark):
    import random
    rnd = random.Random(11)
    values = [0.0, -0.0, 1.0, 2.0, 4.0, 0.5, -1.0, -2.0, 5e-324, -5e-324, 1.7976931348623157e308,
              -1.7976931348623157e308, 3.0, 2.9999999999999996, 4.000000000000001]
    values += [rnd.uniform(-10, 10) for _ in range(500)] + [rnd.lognormvariate(0, 30) for _ in range(200)]
    values += [2.0 ** e * (1 + i / 7) for e in range(-60, 60, 7) for i in range(7)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", ranking.order_bucket(F.col("v")).alias("b")).collect()
    pairs = sorted((r["v"], r["b"]) for r in rows)
    for (v1, b1), (v2, b2) in zip(pairs, pairs[1:]):
        assert b1 <= b2, (v1, b1, v2, b2)
    assert len({b for _, b in pairs}) > len(values) // 3
