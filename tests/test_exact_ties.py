"""Ranks by exact fractions: scores whose difference no double shows do not tie."""

import random
from fractions import Fraction

import pytest

from equirank.operators.ranking import RankSpec, rank_columns, rank_items


def scores(spark, rows):
    """A scores table from ``(candidate, group, weighted_sum, weight_sum, score_sum, num_raters)`` rows."""
    return spark.createDataFrame(
        [(*row, row[2] / row[3], row[4] / row[5]) for row in rows],
        "candidate_number long, candidate_group string, weighted_sum long, weight_sum long, score_sum long, num_raters long, "
        "weighted_score double, unweighted_score double")


def test_close_fractions_rank_apart(spark):
    # The first two fractions share their nearest double.
    assert 630000003 / 180000001 == 630000010 / 180000003
    rows = [(1, "0", 630000003, 180000001, 7, 2), (2, "0", 630000010, 180000003, 14, 4), (3, "1", 1260000006, 360000002, 6, 2)]
    found = {r["candidate_number"]: r for r in rank_items(scores(spark, rows)).collect()}
    order = sorted(rows, key=lambda row: -Fraction(row[2], row[3]))
    best = order[0][0]
    assert {n: r["rank"] for n, r in found.items()} == ({2: 1, 1: 2, 3: 2} if best == 2 else {1: 1, 3: 1, 2: 3})
    assert {n: r["rank_by_group"] for n, r in found.items()} == ({2: 1, 1: 2, 3: 1} if best == 2 else {1: 1, 2: 2, 3: 1})
    assert {n: r["unweighted_rank"] for n, r in found.items()} == {1: 1, 2: 1, 3: 3}
    assert found[1]["percentile"] == found[3]["percentile"] == pytest.approx(0.5 if best == 2 else 2.5 / 3)


def test_ranks_and_percentiles_match_plain_fractions(spark):
    chance, rows = random.Random(5), []
    for number in range(300):
        weights = chance.choice((10**9 + chance.randrange(9), 200 + chance.randrange(3)))
        whole = weights * 7 // 2 + chance.randrange(3)
        factor = chance.choice((1, 1, 3))
        rows.append((number, str(number % 3), whole * factor, weights * factor, 7, 2))
    exact = {row[0]: Fraction(row[2], row[3]) for row in rows}
    assert len(set(exact.values())) > len({float(value) for value in exact.values()})
    for r in rank_items(scores(spark, rows)).collect():
        for peers, rank, percentile in ((exact, "rank", "percentile"), (
                {n: exact[n] for n in exact if n % 3 == r["candidate_number"] % 3}, "rank_by_group", "percentile_by_group")):
            own, values = exact[r["candidate_number"]], list(peers.values())
            below, ties = sum(v < own for v in values), values.count(own)
            assert r[rank] == len(values) - below - ties + 1
            assert r[percentile] == pytest.approx((2 * below + ties + 1) / (2 * len(values)))


def test_rows_without_a_score_have_no_rank(spark):
    table = spark.createDataFrame([(1, 5, 2, 2.5), (2, None, 0, None), (3, 0, 0, None)], "id long, top long, bottom long, value double")
    found = rank_columns(table, "id", [RankSpec("value", None, "rank", fraction=("top", "bottom"))])
    assert {r["id"]: r["rank"] for r in found.collect()} == {1: 1, 2: None, 3: None}
