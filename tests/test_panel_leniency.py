"""Entries without their readers' leniency, on rows made up for these tests, against a dense solution."""

import random

import numpy as np

from equirank.operators import panel
from equirank.operators.leniency import split_scores
from equirank.sources.tables import PANEL_READERS, PANEL_SCORES

RATED = "entry_number long, reader_id long, score long, weight double"


def dense_solution(rows):
    """Adjusted scores and leniencies from the full system of equations."""
    entries, readers = (sorted({row[i] for row in rows}) for i in (0, 1))
    weights = np.array([row[3] for row in rows])
    scores = np.array([row[2] for row in rows], float)
    base = (weights * scores).sum() / weights.sum()
    design = np.zeros((len(rows), len(entries) + len(readers)))
    for i, (entry, reader, _, _) in enumerate(rows):
        design[i, entries.index(entry)] = design[i, len(entries) + readers.index(reader)] = 1
    found = np.linalg.solve(design.T @ (weights[:, None] * design) + np.eye(design.shape[1]), design.T @ (weights * (scores - base)))
    return dict(zip(entries, base + found)), dict(zip(readers, found[len(entries):]))


def check(spark, rows):
    adjusted, leniencies = split_scores(spark.createDataFrame(rows, RATED))
    merits, readers = dense_solution(rows)
    got = {r["entry_number"]: r["adjusted_score"] for r in adjusted.collect()}
    assert got.keys() == merits.keys() and all(abs(got[k] - merits[k]) < 1e-7 for k in merits)
    got = {r["reader_id"]: r["leniency"] for r in leniencies.collect()}
    assert got.keys() == readers.keys() and all(abs(got[k] - readers[k]) < 1e-7 for k in readers)


def test_small_panel_by_hand(spark):
    # Reader 1 gives entry 1 a 3 and entry 3 a 1; reader 2 gives entry 2 a 3 and entry 3 a 5.
    scores = [(1, 1, 1, 3), (2, 1, 3, 1), (3, 2, 2, 3), (4, 2, 3, 5), (4, 2, 3, 5), (5, 3, 2, 1), (6, 1, 2, None)]
    readers = [(1, 100_000_000), (2, 100_000_000), (3, None)]
    report, _ = panel.rank_without_leniency(spark.createDataFrame(scores, PANEL_SCORES), spark.createDataFrame(readers, PANEL_READERS))
    rows = {r["entry_number"]: r for r in report.collect()}
    assert {n: round(r["adjusted_score"], 7) for n, r in rows.items()} == {1: 3.4, 2: 2.6, 3: 3.0}
    assert {n: (r["adjusted_rank"], r["num_readers"]) for n, r in rows.items()} == {1: (1, 1), 2: (3, 1), 3: (2, 2)}


def test_head_reader_and_popular_entry_match_the_dense_solution(spark):
    draw = random.Random(5)
    pairs = {(entry, 0) for entry in range(80)} | {(7, reader) for reader in range(60)}
    pairs |= {(draw.randrange(80), draw.randrange(60)) for _ in range(150)} | {(900, 901)}
    check(spark, [(entry, reader, draw.randint(1, 5), draw.uniform(.3, 1)) for entry, reader in sorted(pairs)])


def test_equal_scores_and_empty_panels(spark):
    check(spark, [(1, 1, 4, 1.0), (2, 1, 4, .5)])
    assert [found.count() for found in split_scores(spark.createDataFrame([], RATED))] == [0, 0]
