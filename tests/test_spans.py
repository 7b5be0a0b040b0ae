"""Figures of spans of rounds against plain distinct counts."""

from collections import defaultdict
from equirank.plans import jobs
from equirank.sources.tables import read_table


def plain(forms, rounds):
    found = defaultdict(lambda: (set(), set()))
    for r in forms.select("form_round", "candidate_number", "response_id", "rater_email").collect():
        for first in rounds:
            for last in rounds:
                if first <= r["form_round"] <= last and r["candidate_number"] is not None:
                    responses, raters = found[first, last, r["candidate_number"]]
                    responses.add(r["response_id"])
                    raters.update({r["rater_email"]} - {None})
    return {key: (len(responses), len(raters)) for key, (responses, raters) in found.items()}


def test_spans_match_distinct_counts(spark, small_dir):
    want = plain(read_table(spark, small_dir, "rating_forms"), range(1, 9))
    found = {tuple(r)[:3]: (r["responses"], r["estimated_raters"]) for r in jobs.round_span_figures(spark, small_dir).collect()}
    assert found.keys() == want.keys()
    assert all(found[key][0] == responses and abs(found[key][1] - raters) <= 0.05 * raters for key, (responses, raters) in want.items())
