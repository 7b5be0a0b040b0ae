"""A small rating session, made up for the tests so that its results can be worked out by hand.

Four raters rate two candidates of group "0" (11 and 12) and three of group
"1" (21 to 23). Names hold spaces, quotes, commas and a line break.
"""

from __future__ import annotations

import datetime as dt

from equirank.sources.tables import CANDIDATES, MEMBERS, RATING_FORMS

NAMES = {"ana": 'Ana "Annie" Lee ', "ben": "Ben, Jr.", "cleo": " Cleo\nRay", "dov": "Dov \\ Katz"}

CANDIDATE_GROUPS = {11: "0", 12: "0", 21: "1", 22: "1", 23: "1"}

RATINGS = [
    ("ana", 11, 4), ("ana", 12, 4), ("ana", 21, 5), ("ana", 22, 3),
    ("ben", 11, 4), ("ben", 12, 2), ("ben", 22, 3), ("ben", 23, 3),
    ("cleo", 11, 4), ("cleo", 12, 4), ("cleo", 21, 5), ("cleo", 23, 3),
    ("dov", 12, 1),
]


def mock_tables(spark):
    """Forms, members and candidates of the session."""
    at = dt.datetime(2031, 5, 2, 9)
    forms = [(1000 + i, at, at, rater, candidate, score, 1, None)
             for i, (rater, candidate, score) in enumerate(RATINGS)]
    return (spark.createDataFrame(forms, RATING_FORMS),
            spark.createDataFrame([(rater, name, 2033) for rater, name in NAMES.items()], MEMBERS),
            spark.createDataFrame([(number, f"Candidate {number}", group)
                                   for number, group in CANDIDATE_GROUPS.items()], CANDIDATES))
