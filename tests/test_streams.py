"""Streaming jobs on made-up forms: hand-derived results over restarts, late responses and repeated deliveries."""

from datetime import datetime, timedelta

import pytest

from equirank.sources.tables import DISCUSSION_VOTES, RATING_FORMS
from equirank.streaming import forms as streams

START = datetime(2024, 3, 1, 12)
MEMBERS = [("ann@x.org", "Ann", 2025), ("bob@x.org", "Bob", 2025), ("cat@x.org", "Cat", 2026)]
CANDIDATES = [(1, "One", "0"), (2, "Two", "1")]


def form(response_id, hours, rater, candidate, score, delay=0):
    at = START + timedelta(hours=hours)
    return (response_id, at, at + timedelta(hours=delay), rater, candidate, score, 1, None)


# Each list is delivered before one run of the job.
FIRST = [form(1, 0, "ann@x.org", 1, 5), form(2, 1, "bob@x.org", 1, 2), form(3, 2, "eve@x.org", 1, 4),
         form(4, 3, "ann@x.org", 2, None), form(1, 0, "ann@x.org", 1, 5)]
SECOND = [form(5, 4, "ann@x.org", 1, 3), form(6, -1, "bob@x.org", 1, 5, delay=6), form(2, 1, "bob@x.org", 1, 2),
          form(3, 2, "eve@x.org", 1, 4), form(7, 5, "cat@x.org", 2, 4), form(8, 6, None, 2, 4)]


@pytest.fixture
def session(spark, tmp_path):
    members = spark.createDataFrame(MEMBERS, "member_email string, member_name string, class_year int")
    candidates = spark.createDataFrame(CANDIDATES, "candidate_number long, candidate_name string, candidate_group string")

    def run(job, *folders, deliveries=(FIRST, SECOND), schema=RATING_FORMS, rosters=True):
        """The job's result after each delivery, the job being started anew each time."""
        results = []
        for rows in deliveries:
            spark.createDataFrame(rows, schema).coalesce(2).write.mode("append").parquet(f"{tmp_path}/landing")
            tables = (members, candidates) if rosters else ()
            found = job(spark, f"{tmp_path}/landing", *tables, *(f"{tmp_path}/{name}" for name in folders), f"{tmp_path}/checkpoint", files_per_batch=1)
            results.append(sorted(map(tuple, found.collect()), key=str))
        return results

    return run


def test_forms_land_once(session):
    first, second = session(streams.ingest_forms, "sink", rosters=False)
    assert [row[0] for row in first] == [1, 2, 3, 4] and [row[0] for row in second] == list(range(1, 9))


def test_unresolvable_forms_are_set_aside_once(session):
    first, second = session(streams.quarantine_forms, "sink")
    assert [row[:2] for row in first] == [(3, "unknown_rater")]
    assert [row[:2] for row in second] == [(3, "unknown_rater"), (8, "null_rater")]


def test_latest_scores_stay_current(session):
    first, second = session(streams.upsert_latest_scores, "table", "quarantine")
    assert [(row[0], row[1], row[3], row[5]) for row in first] == [("ann@x.org", 1, 5, 1), ("bob@x.org", 1, 2, 2)]
    # A newer score replaces the old one; the older late response 6 changes nothing.
    assert [(row[0], row[1], row[3], row[5]) for row in second] == [
        ("ann@x.org", 1, 3, 5), ("bob@x.org", 1, 2, 2), ("cat@x.org", 2, 4, 7)]


def test_running_scores_replace_old_ones(session):
    assert session(streams.candidate_running_scores, "table", "log") == [[(1, 2, 7, 3.5)], [(1, 2, 5, 2.5), (2, 1, 4, 4.0)]]


@pytest.mark.parametrize("job, side", [(streams.upsert_latest_scores, "quarantine"), (streams.candidate_running_scores, "log")])
def test_streams_write_each_newer_score_once(spark, session, tmp_path, job, side):
    session(job, "table", side)
    written = spark.read.schema("response_id long").parquet(f"{tmp_path}/table/data/*/bucket=*")
    assert sorted(row[0] for row in written.collect()) == [1, 2, 5, 7]


def test_days_count_responses_that_arrive_in_time(session):
    late = [*SECOND, form(9, 0, "cat@x.org", 1, 1, delay=37)]
    first, second = session(streams.daily_window_counts, "log", deliveries=(FIRST, late))
    day = datetime(2024, 3, 1)
    assert first == [(day, "0", day + timedelta(days=1), 2, 3.5)]
    # Re-scores count; response 9 came over a day after its day had ended.
    assert [(row[1], *row[3:]) for row in second] == [("0", 4, 3.75), ("1", 1, 4.0)]


def test_votes_are_tallied_once(session):
    cast = [(1, 1, "ann@x.org", 1, START), (2, 1, "bob@x.org", -1, START), (1, 1, "ann@x.org", 1, START)]
    more = [(3, 1, "cat@x.org", 1, START), (2, 1, "bob@x.org", -1, START), (4, 2, "ann@x.org", None, START)]
    first, second = session(streams.vote_tally, "log", deliveries=(cast, more), schema=DISCUSSION_VOTES, rosters=False)
    assert first == [(1, 1, 0, 1, 0, 0.0)]
    assert second == [(1, 2, 0, 1, 0, pytest.approx(1 / 3)), (2, 0, 0, 0, 1, None)]
