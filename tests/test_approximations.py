"""Approximate jobs against exact counts, within their stated error bounds."""

from oracle import duckdb_rows
from pyspark.sql import functions as F

from equirank.operators import ranking
from equirank.plans import jobs, reference_sql


def test_approx_rater_count_within_five_percent(spark, small_dir):
    got = {r[0]: r[1] for r in jobs.approx_candidate_rater_count(spark, small_dir).collect()}
    _, exact = duckdb_rows(small_dir, reference_sql.APPROX_CANDIDATE_RATER_COUNT_EXACT_SQL)
    assert set(got) == {r[0] for r in exact}
    for cand, n in exact:
        assert abs(got[cand] - n) <= 0.05 * n


def test_approx_rank_within_one_percent_and_ties_equal(spark, small_dir):
    approx = jobs.approx_rank_overall(spark, small_dir)
    exact = jobs.rank_weighted(spark, small_dir)
    rows = approx.join(exact.select("candidate_number", "rank"), "candidate_number").collect()
    n = len(rows)
    for r in rows:
        assert abs(r["approx_rank"] - r["rank"]) <= 0.01 * n
    by_score = {}
    for r in rows:
        by_score.setdefault(r["weighted_score"], set()).add(r["approx_rank"])
    assert all(len(v) == 1 for v in by_score.values())


def test_approx_cutoffs_are_data_values_within_rank_error(spark, small_dir):
    dev = jobs.rater_deviation(spark, small_dir)
    values = sorted(r[0] for r in dev.select("deviation").collect())
    n = len(values)
    for r in jobs.calibrate_cutoffs_approx(spark, small_dir).collect():
        q, c = r["quantile"], r["cutoff"]
        assert c in values
        below = sum(v < c for v in values)
        at_or_below = sum(v <= c for v in values)
        assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_calibrated_report_uses_derived_schedule(spark, small_dir):
    out = jobs.calibrated_item_report(spark, small_dir)
    base = jobs.rank_weighted(spark, small_dir)
    assert out.count() == base.count()
    assert out.filter(F.col("rank").isNull()).count() == 0


def test_approx_rank_keeps_its_bound_with_an_outlier_and_ties(spark):
    values = [i / 7919 for i in range(5000)] + [0.25] * 1500 + [1e12, -3.5, None]
    table = spark.createDataFrame([(v,) for v in values], "score double")
    known = sorted((v for v in values if v is not None), reverse=True)
    exact = {}
    for place, v in enumerate(known, start=1):
        exact.setdefault(v, place)
    rows = ranking.approx_rank(table, "score").collect()
    assert len(rows) == len(values)
    assert all(r["approx_rank"] is None if r["score"] is None
               else abs(r["approx_rank"] - exact[r["score"]]) <= 0.01 * len(known) for r in rows)
    assert len({(r["score"], r["approx_rank"]) for r in rows}) == len(exact) + 1
