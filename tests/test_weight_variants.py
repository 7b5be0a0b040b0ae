"""Rankings under two kinds of weights share one pass over the ratings."""

import pytest
from mock_session import mock_tables

from equirank.plans.pipeline import ScoredSession, rank_change_report


@pytest.mark.parametrize("options", [{"weight_scope": "group"}, {"baseline": "pooled"}])
def test_one_pass_equals_two_rankings(spark, options):
    base = ScoredSession(*mock_tables(spark))
    other = base.variant(**options)
    found = {r["candidate_number"]: r for r in rank_change_report(other, base, with_percentiles=True).collect()}
    new, old = ({r["candidate_number"]: r for r in session.ranks.collect()} for session in (other, base))
    assert found.keys() == new.keys()
    for number, row in found.items():
        assert row["weighted_score"] == new[number]["weighted_score"]
        assert all(row[name] == new[number][name] for name in ("rank", "rank_by_group", "percentile", "percentile_by_group"))
        assert row["rank_change"] == old[number]["rank"] - new[number]["rank"]


def test_ratings_are_read_once(spark, capsys, monkeypatch):
    from equirank.plans import pipeline
    plans = []
    keep = pipeline.materialize
    monkeypatch.setattr(pipeline, "materialize", lambda df, name: plans.append((name, df)) or keep(df, name))
    base = ScoredSession(*mock_tables(spark))
    rank_change_report(base.with_schedule([(0.5, 1.0), (2.0, 0.5)]), base).collect()
    assert [name for name, _ in plans] == ["clean_ratings", "rater_deviation", "compared_scores"]
    capsys.readouterr()
    dict(plans)["compared_scores"].explain("formatted")
    # The cleaned ratings are the only input with a score.
    assert capsys.readouterr().out.count("score:bigint") == 1
