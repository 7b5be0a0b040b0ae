"""Exact panel ranks, standings by round, class-year blocs and the job on CSV files, on rows made up for these tests."""

import datetime as dt

import pytest
from mock_session import NAMES, RATINGS, mock_tables

from equirank.operators import bias, panel
from equirank.plans.pipeline import ScoredSession
from equirank.plans.standings import ratings_by_round, standing_by_round
from equirank.sources.tables import FORM_ROUNDS, MEMBERS, PANEL_READERS, PANEL_SCORES, RATING_FORMS


def test_fractions_that_share_a_double_rank_apart(spark):
    big = 90_000_000
    readers = spark.createDataFrame([(1, big), (2, big + 1), (3, big + 3), (4, None), (5, 7)], PANEL_READERS)
    # Entries 10, 11 and 14 have 3. Entry 16 has a little more weight on its 4 than 15. Reader 4 has no weight, reader 9 no row.
    scores = [(1, 1, 10, 3), (2, 1, 11, 3), (3, 5, 12, 4), (4, 4, 12, 1), (5, 9, 12, 1), (6, 1, 13, None), (7, 1, 14, 5),
              (8, 1, 14, 3), (8, 1, 14, 3), (9, 2, 15, 4), (10, 1, 15, 3), (11, 3, 16, 4), (12, 1, 16, 3)]
    rows = {r["entry_number"]: r for r in panel.rank_entries(
        spark.createDataFrame(scores, PANEL_SCORES), readers).collect()}
    assert {entry: r["rank"] for entry, r in rows.items()} == {12: 1, 16: 2, 15: 3, 10: 4, 11: 4, 14: 4}
    assert rows[14]["equal_fractions"] == 3 and rows[12]["weight_sum"] == 7


def test_digits_order_neighbouring_fractions(spark):
    pairs = [(630000003, 180000001), (630000010, 180000003), (7, 2), (14, 4),
             (2**62 - 1, 2**62), (2**62 - 2, 2**62 - 1)]
    digits = [r[0] for r in spark.createDataFrame(pairs, "a long, b long").select(panel.fraction_digits("a", "b")).collect()]
    assert digits[0] < digits[1] and digits[2] == digits[3] and digits[5] < digits[4]
    assert 630000003 / 180000001 == 630000010 / 180000003


def test_blocs_are_compared_with_everyone_else(spark):
    members = spark.createDataFrame([("a", None, 2030), ("b", None, 2030), ("c", None, 2031), ("d", None, None)], MEMBERS)
    clean = spark.createDataFrame(
        [("a", 1, "0", 1), ("b", 1, "0", 3), ("c", 1, "0", 2), ("d", 1, "0", 4), ("a", 2, "0", 5)],
        "rater_email string, candidate_number long, candidate_group string, score long")
    rows = {r["class_year"]: tuple(r)[2:] for r in bias.bloc_scoring(clean, members).collect()}
    assert rows == {2030: (2, 2, 2.0, -1.0), 2031: (1, 1, 2.0, round(2 - 8 / 3, 9))}


def test_standings_equal_the_ranking_of_each_rounds_forms(spark):
    _, members, candidates = mock_tables(spark)
    at = dt.datetime(2031, 5, 2, 9)
    # The first seven ratings come in round 1, the others in round 3, and ben thinks again about 12.
    forms = [(i, at + dt.timedelta(days=i // 7), at, rater, number, score, 1 if i < 7 else 3, None)
             for i, (rater, number, score) in enumerate([*RATINGS, ("ben", 12, 5)])]
    forms = spark.createDataFrame(forms, RATING_FORMS)
    rounds = spark.createDataFrame([(n, None, at, at) for n in (1, 2, 3)], FORM_ROUNDS)
    got = standing_by_round(forms, members, candidates, rounds).collect()
    ranks = {}
    for number in (1, 2, 3):
        expected = ScoredSession(forms.where(f"form_round <= {number}"), members, candidates).ranks.collect()
        ranks[number] = {r["candidate_number"]: r["rank"] for r in expected}
        assert ({(r["candidate_number"], r["weighted_score"], r["rank"], r["rank_by_group"]) for r in expected}
                == {(r["candidate_number"], r["weighted_score"], r["rank"], r["rank_by_group"])
                    for r in got if r["round_no"] == number})
    for r in got:
        before = ranks.get(r["round_no"] - 1, {}).get(r["candidate_number"])
        assert r["rank_change"] == (None if before is None else before - r["rank"])


def test_a_rating_is_held_once_for_all_its_rounds(spark):
    _, members, candidates = mock_tables(spark)
    at = dt.datetime(2031, 5, 2, 9)
    # Ben scores 12 again in round 3. What comes in round 4 was submitted before that.
    forms = [(1, at, at, "ana", 11, 4, 1, None), (2, at, at, "ben", 12, 2, 1, None),
             (4, at + dt.timedelta(days=2), at, "ben", 12, 5, 3, None), (3, at + dt.timedelta(days=1), at, "ben", 12, 1, 4, None)]
    rounds = spark.createDataFrame([(n, None, at, at) for n in (1, 2, 3, 4)], FORM_ROUNDS)
    got = ratings_by_round(spark.createDataFrame(forms, RATING_FORMS), members, candidates, rounds).collect()
    assert sorted((r["rater_email"], r["score"], r["rounds"]) for r in got) == [
        ("ana", 4, [1, 2, 3, 4]), ("ben", 2, [1, 2]), ("ben", 5, [3]), ("ben", 5, [4])]


def write_csv(folder, **files):
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return str(folder)


@pytest.fixture
def rosters(tmp_path):
    quoted = "".join('{},"{}"\n'.format(key, name.replace('"', '""')) for key, name in NAMES.items())
    return (write_csv(tmp_path / "members", all="member_email,member_name\n" + quoted),
            write_csv(tmp_path / "candidates", all="candidate_group,candidate_number,candidate_name\n0,1,One\n1,2,Two\n"))
