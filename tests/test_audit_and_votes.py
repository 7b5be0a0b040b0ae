"""Hand-derived results of checks, audit and votes on a small made-up session."""

from datetime import datetime, timedelta

import pytest

from equirank.operators import cleaning, ranking, rosters, votes
from equirank.sources.tables import DISCUSSION_VOTES, RATING_FORMS

DAY = datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def session(spark):
    rows = [(1, "ann", 1, 5), (1, "ann", 1, 5), (2, "ann", 1, 3), (3, "bob", 1, None), (4, "bob", 1, 4), (5, "eve", 1, 2),
            (6, "eve", 2, 2), (7, None, 1, 2), (8, "bob", 9, 1), (9, "cat", 2, None), (10, "dup", 1, 1)]
    forms = spark.createDataFrame(
        [(i, DAY + timedelta(minutes=i), DAY + timedelta(minutes=i), rater, number, score, 1, None) for i, rater, number, score in rows], RATING_FORMS)
    members = spark.createDataFrame([("ann", "Ann", 1), ("bob", None, 1), ("cat", "Cat", 2), ("dup", "D", 1), ("dup", "E", 1)],
                                    "member_email string, member_name string, class_year int")
    candidates = spark.createDataFrame([(1, "One", "0"), (2, "Two", "1"), (3, "Three", None)],
                                       "candidate_number long, candidate_name string, candidate_group string")
    return forms, members, candidates


AUDIT = {"rows_read": 11, "repeated_deliveries": 1, "quarantined": 5, "incomplete": 2, "superseded": 1, "kept": 2}


def test_audit_counts_every_row_once(session):
    assert cleaning.cleaning_audit(*session).first().asDict() == AUDIT
    assert sum(AUDIT.values()) == 2 * AUDIT["rows_read"]
    empty = cleaning.cleaning_audit(session[0].where("false"), *session[1:]).first().asDict()
    assert empty == dict.fromkeys(AUDIT, 0)


def test_responses_without_a_rater_match_no_email(spark, session):
    forms, members, candidates = session
    # Response 7 has no rater; the made-up email is its id.
    numbered = members.union(spark.createDataFrame([("7", "Seven", 1)], members.schema))
    assert cleaning.cleaning_audit(forms, numbered, candidates).first().asDict() == AUDIT


def test_orphans_are_listed_with_their_responses(session):
    forms, members, candidates = session
    assert {(r["rater_email"], r["responses"]) for r in rosters.orphan_raters(forms, members).collect()} == {("eve", 2), (None, 1)}
    assert [tuple(r)[:3] for r in rosters.orphan_candidates(forms, candidates).collect()] == [(9, 1, 1)]


def test_votes_blend_and_final_standing(spark):
    cast = [(1, 1, "a", 1), (1, 1, "a", 1), (2, 1, "b", 0), (3, 2, "a", -1), (4, 2, "b", 7), (5, 2, "c", None), (6, 2, "a", 1)]
    table = spark.createDataFrame([(*row, DAY + timedelta(minutes=row[0])) for row in cast], DISCUSSION_VOTES)
    summary = votes.vote_summary(table)
    assert sorted(map(tuple, summary.collect())) == [(1, 1, 1, 0, 0, 0.5), (2, 1, 0, 1, 2, 0.0)]
    assert [tuple(r) for r in votes.voter_conflicts(table).collect()] == [(2, "a", 2, 2, -1, 1)]
    scores = spark.createDataFrame([(1, "0", 3.0, 6, 2), (2, "0", 4.0, 8, 2), (3, "1", 5.0, 5, 1)],
                                   "candidate_number long, candidate_group string, weighted_score double, weighted_sum long, weight_sum long")
    blend = votes.blend_final_score(scores, summary)
    # 2/3 of the score on a scale from 0 to 1, and 1/3 of the vote on such a scale.
    assert {r["candidate_number"]: r["final_score"] for r in blend.collect()} == {
        1: pytest.approx(2 / 3 * 0.5 + 1 / 3 * 0.75), 2: pytest.approx(2 / 3 * 0.75 + 1 / 3 * 0.5), 3: None}
    standing = {r["candidate_number"]: r for r in votes.final_standing(blend).collect()}
    assert {n: (r["final_rank"], r["final_rank_by_group"], r["final_percentile"], r["rank"]) for n, r in standing.items()} == {
        2: (1, 1, 1.0, 2), 1: (2, 2, 0.5, 3)}


def test_extreme_raters_are_named(spark):
    means = spark.createDataFrame([("a", 2.0, 3), ("b", 4.0, 1), ("c", 2.0, 5)], "rater_email string, avg_score double, num_ratings long")
    names = spark.createDataFrame([("a", "Ann"), ("b", "Bob")], "member_email string, member_name string")
    found = ranking.extreme_raters(means, names, 2).collect()
    assert sorted((r["side"], r["position"], r["rater_email"], r["member_name"]) for r in found) == [
        ("highest", 1, "b", "Bob"), ("highest", 2, "a", "Ann"), ("lowest", 1, "a", "Ann"), ("lowest", 2, "c", None)]
