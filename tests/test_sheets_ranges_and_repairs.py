"""Discussion sheets, rank ranges and repaired emails, on rows made up for these tests."""

import datetime as dt
import math

from mock_session import NAMES, mock_tables

from equirank.operators import lists, ranges, repairs
from equirank.plans.discussion import discussion_sheet
from equirank.plans.pipeline import ScoredSession
from equirank.sources.tables import CANDIDATES, MEMBERS, RATING_FORMS

AT = dt.datetime(2031, 5, 2, 9)


def form(number, rater, candidate, score, note=None, hours=0):
    at = AT + dt.timedelta(hours=hours)
    return (number, at, at, rater, candidate, score, 1, note)


def test_a_list_over_many_ranges_is_in_order(spark):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, id % 7, 99) as k", "(id * 7919) % 20011 as v", "id")
    got = {r["k"]: r["all"] for r in lists.ordered_lists(rows, "k", ["v"], ["id"], "all").collect()}
    assert len(got[99]) == 18_000 and sum(map(len, got.values())) == 20_000
    assert all([e["v"] for e in found] == sorted(e["v"] for e in found) for found in got.values())


def test_sheet_holds_every_comment_unchanged(spark):
    forms, members, candidates = mock_tables(spark)
    long = 'said "no", twice,\r\n then né 🙂 ' * 3000
    # Ben's comment comes with no score, and the first of dov's with a score that he replaces.
    notes = [form(1, "ben", 12, None, long, 3), form(2, "dov", 12, 5, "  same ", -9), form(3, "dov", 12, 1, "  same ", 1),
             form(3, "dov", 12, 1, "  same ", 1), form(4, "ana", 12, 4, " \t\r\n", 1), form(5, "eve", 12, 4, "unknown rater")]
    session = ScoredSession(forms.unionByName(spark.createDataFrame(notes, RATING_FORMS)), members, candidates)
    rows = {r["candidate_number"]: r for r in discussion_sheet(session).collect()}
    assert set(rows) == {11, 12, 21, 22, 23} and rows[11]["comments"] == []
    assert [tuple(c) for c in rows[12]["comments"]] == [
        (NAMES["dov"], 5, "  same "), (NAMES["dov"], 1, "  same "), (NAMES["ben"], None, long)]
    assert rows[12]["names"] == [NAMES[rater] for rater in ("ana", "ben", "cleo", "dov")]


def rated(spark, rows):
    session_rows = spark.createDataFrame(rows, "rater_email string, candidate_number long, score long, e long")
    scores = session_rows.groupBy("candidate_number").agg({"score": "avg"}).toDF("candidate_number", "weighted_score")
    ranks = scores.selectExpr("candidate_number", "cast(rank() over (order by weighted_score desc) as long) as rank")
    return {r["candidate_number"]: r for r in ranges.rank_ranges(session_rows, scores, ranks).collect()}


def test_only_intervals_apart_fix_a_rank(spark):
    # Each of three candidates has 100 ratings with the same spread. Means are 4.5, 4.4 and 1.5.
    def many(candidate, high, low, highs):
        return [(f"r{i}", candidate, high if i < highs else low, 100) for i in range(100)]

    rows = rated(spark, many(1, 5, 4, 50) + many(2, 5, 4, 40) + many(3, 2, 1, 50))
    spread = math.sqrt((25 + 24 + 25) / (300 - 3))
    assert math.isclose(rows[1]["high_score"], 4.5 + 1.96 * spread / 10)
    assert {n: (r["best_rank"], r["rank"], r["worst_rank"]) for n, r in rows.items()} == {1: (1, 1, 2), 2: (1, 2, 2), 3: (3, 3, 3)}


def test_single_ratings_say_nothing_about_ranks(spark):
    rows = rated(spark, [("a", 1, 5, 100), ("a", 2, 1, 100)])
    assert all((r["low_score"], r["high_score"], r["best_rank"], r["worst_rank"]) == (None, None, 1, 2) for r in rows.values())
    assert rated(spark, [("a", 1, 5, 100), ("b", 1, 5, 100), ("a", 2, 1, 100)])[2]["best_rank"] == 2


def test_mistyped_emails_are_repaired_at_once(spark):
    members = spark.createDataFrame(
        [("ana", "A", 1), ("ben", "B", 1), ("ben", "Other", 1), ("cleo", "C", 1), ("CLEO", "D", 1), ("dov", None, None)], MEMBERS)
    candidates = spark.createDataFrame([(1, "One", "0"), (2, "Two", None)], CANDIDATES)
    forms = spark.createDataFrame([
        form(1, "ana", 1, 2), form(2, "ANA", 1, 4, hours=1), form(3, "\tana \n", 1, 5, hours=2), form(3, "\tana \n", 1, 5, hours=2),
        form(4, "Ana", 2, 3), form(5, "Ana", 1, None), form(6, "Ana", None, 3), form(7, "Ben", 1, 3), form(8, "ben", 1, 3),
        form(9, "Cleo", 1, 3), form(10, " dov", 1, 1), form(11, None, 1, 1), form(12, "eve", 1, 1)], RATING_FORMS)
    repaired = repairs.repair_forms(forms, members)
    assert repaired.count() == forms.count()
    got = {r["response_id"]: (r["matched_email"], r["outcome"], r["previous_score"])
           for r in repairs.repair_outcomes(repaired, candidates).collect()}
    lost = (None, "unmatched", None)
    assert got == {2: ("ana", "superseded", None), 3: ("ana", "counted", 2), 4: ("ana", "dropped", None), 5: ("ana", "dropped", None),
                   6: ("ana", "dropped", None), 7: lost, 8: lost, 9: lost, 10: ("dov", "counted", None), 12: lost}
    again = repairs.repair_outcomes(repairs.repair_forms(repaired, members), candidates)
    assert {r["outcome"] for r in again.collect()} == {"unmatched"}
