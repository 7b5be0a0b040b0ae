"""Results on the small made-up session, worked out by hand from the definitions.

Group "0": ana and cleo give only 4, ben half 4 and half 2, dov only 1. The mean
shares are .625 for 4, .125 for 2 and .25 for 1, so ana, ben and cleo are off by
.75 (weight .85) and dov by 1.5 (weight .30). Group "1": ana and cleo give half
5 and half 3, ben only 3. The mean shares are 1/3 and 2/3, so ana and cleo are
off by 1/3 (weight 1) and ben by 2/3 (weight .90).
"""

from fractions import Fraction

import pytest
from mock_session import NAMES, mock_tables

from equirank.operators import bias, scoring
from equirank.plans.pipeline import ScoredSession

EFFECTIVE = {"ana": 185, "ben": 175, "cleo": 185, "dov": 30}
# Sum of score times weight, and sum of weights.
WEIGHTED = {11: (2180, 545), 12: (1860, 575), 21: (1850, 370), 22: (1080, 360), 23: (1080, 360)}
RANK = {11: 2, 12: 3, 21: 1, 22: 4, 23: 4}
UNWEIGHTED_RANK = {11: 2, 12: 5, 21: 1, 22: 3, 23: 3}
PERCENTILE = {11: .8, 12: .6, 21: 1.0, 22: .3, 23: .3}
RANK_BY_GROUP = {11: 1, 12: 2, 21: 1, 22: 2, 23: 2}
UNWEIGHTED_BY_GROUP = {11: 1, 12: 2, 21: 1, 22: 2, 23: 2}
PERCENTILE_BY_GROUP = {11: 1.0, 12: .5, 21: 1.0, 22: .5, 23: .5}
GROUP_MATCHED = {11: (1020, 255), 12: (880, 285), 21: (1000, 200), 22: (570, 190), 23: (570, 190)}
# With raters of four ratings or more shifted to a mean of 3 in each group; dov has one.
MEAN_SHIFTED = {11: 10 / 3, 12: 2.25, 21: 4.0, 22: 2.5, 23: 2.5}
STDDEV = {11: 0, 12: 1.5, 21: 0, 22: 0, 23: 0}
EXTREMES = {11: (4, {"ana", "ben", "cleo"}, 4, {"ana", "ben", "cleo"}), 12: (1, {"dov"}, 4, {"ana", "cleo"}),
            21: (5, {"ana", "cleo"}, 5, {"ana", "cleo"}), 22: (3, {"ana", "ben"}, 3, {"ana", "ben"}),
            23: (3, {"ben", "cleo"}, 3, {"ben", "cleo"})}


@pytest.fixture(scope="module")
def session(spark):
    return ScoredSession(*mock_tables(spark))


def by_candidate(df):
    return {r["candidate_number"]: r for r in df.collect()}


def test_clean_keeps_every_rating(session):
    assert session.clean.count() == 13


def test_baselines(session):
    got = {(r["candidate_group"], r["score"]): r["baseline"] for r in session.baseline.collect()}
    assert got == pytest.approx({("0", 1): .25, ("0", 2): .125, ("0", 4): .625, ("1", 3): 2 / 3, ("1", 5): 1 / 3})


def test_effective_weights(session):
    got = {r["rater_email"]: r["effective_hundredths"] for r in session.effective.collect()}
    assert got == EFFECTIVE


def test_weighted_scores_are_exact_fractions(session):
    scores = by_candidate(session.scores)
    for item, (num, den) in WEIGHTED.items():
        assert scores[item]["weighted_score"] == num / den
    assert scores[22]["weighted_score"] == scores[23]["weighted_score"]


def test_weighted_sums(session):
    sums = by_candidate(scoring.candidate_weighted_mean(session.rated))
    for item, (num, den) in WEIGHTED.items():
        assert Fraction(sums[item]["weighted_sum"], sums[item]["weight_sum"]) == Fraction(num, den)


def test_ranks_and_percentiles(session):
    ranks = by_candidate(session.ranks)
    for item in WEIGHTED:
        r = ranks[item]
        assert r["rank"] == RANK[item]
        assert r["unweighted_rank"] == UNWEIGHTED_RANK[item]
        assert r["rank_diff"] == UNWEIGHTED_RANK[item] - RANK[item]
        assert r["percentile"] == pytest.approx(PERCENTILE[item])
        assert r["rank_by_group"] == RANK_BY_GROUP[item]
        assert r["unweighted_rank_by_group"] == UNWEIGHTED_BY_GROUP[item]
        assert r["percentile_by_group"] == pytest.approx(PERCENTILE_BY_GROUP[item])


def test_extremes_come_from_tied_raters(session):
    scores = by_candidate(session.scores)
    lists = by_candidate(scoring.candidate_extremes(session.clean))
    for item, (lo, lo_raters, hi, hi_raters) in EXTREMES.items():
        assert scores[item]["lowest_score"] == lo and scores[item]["highest_score"] == hi
        assert scores[item]["lowest_rater"] in lo_raters
        assert scores[item]["highest_rater"] in hi_raters
        assert set(lists[item]["lowest_raters"]) == lo_raters
        assert set(lists[item]["highest_raters"]) == hi_raters


def test_group_matched_weights(session):
    got = by_candidate(scoring.weighted_mean_group_matched(session.clean, session.weights))
    for item, (num, den) in GROUP_MATCHED.items():
        assert got[item]["weighted_score"] == num / den


def test_mean_shift(session):
    got = by_candidate(bias.mean_shift_normalize(session.clean, min_ratings=4))
    for item, v in MEAN_SHIFTED.items():
        assert got[item]["mean_shifted_score"] == pytest.approx(v, abs=1e-6)


def test_controversy(session):
    got = by_candidate(scoring.candidate_controversy(session.clean))
    for item, v in STDDEV.items():
        assert got[item]["score_stddev"] == pytest.approx(v, abs=1e-6)


def test_summaries(session):
    overall = session.summary_overall().first()
    assert overall["mean_weighted"] == pytest.approx((4 + 1860 / 575 + 5 + 3 + 3) / 5)
    assert overall["mean_unweighted"] == pytest.approx(3.55)
    groups = {r["candidate_group"]: r for r in session.summary_by_group().collect()}
    assert groups["0"]["mean_weighted"] == pytest.approx((4 + 1860 / 575) / 2)
    assert groups["1"]["mean_unweighted"] == pytest.approx(11 / 3)


def test_item_report_columns(session):
    report = session.item_report()
    assert report.columns == [
        "candidate_number", "weighted_score", "candidate_name", "candidate_group", "num_raters",
        "unweighted_score", "lowest_rater", "lowest_score", "highest_rater", "highest_score",
        "rank", "unweighted_rank", "rank_diff", "percentile", "rank_by_group",
        "percentile_by_group", "unweighted_rank_by_group", "rank_diff_by_group"]
    rows = by_candidate(report)
    assert rows[12]["lowest_rater"] == NAMES["dov"]
    assert rows[12]["highest_rater"] in {NAMES["ana"], NAMES["cleo"]}
    assert rows[11]["candidate_name"] == "Candidate 11"


def test_rater_group_coverage(session):
    got = {r["rater_email"]: r for r in bias.rater_group_coverage(session.weights).collect()}
    assert got["ben"]["group_ratings"] == {"0": 2, "1": 2}
    assert got["ben"]["effective_hundredths"] == 175 and got["ben"]["inflation"] == pytest.approx(2.0)
    assert got["ana"]["matched_hundredths"] == pytest.approx(92.5)
    assert got["dov"]["groups"] == 1 and got["dov"]["inflation"] == pytest.approx(1.0)


def test_merging_a_batch_again_changes_nothing(session, spark, tmp_path):
    from equirank.plans.incremental import ratings_table
    table = ratings_table(str(tmp_path))
    want = sorted(map(tuple, session.clean.collect()))
    assert len(want) == 13 and table.merge(session.clean) and sorted(map(tuple, table.read(spark).collect())) == want
    assert table.merge(session.clean) == [] and sorted(map(tuple, table.read(spark).collect())) == want
