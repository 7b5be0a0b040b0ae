"""Named jobs over a session folder: each takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet file per input table (rating_forms, members,
candidates, discussion_votes, form_rounds). Every job returns a lazy
DataFrame, except the whole-job reports, which write their outputs under
the shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equirank.functions.weights import QUANTILE_WEIGHTS
from equirank.operators import bias, cleaning, panel, ranges, ranking, repairs, rosters, scoring, spans, votes
from equirank.plans.pipeline import (
    ScoredSession,
    calibrated_schedule,
    rank_change_report,
    schedule_rows,
)
from equirank.plans import discussion, incremental, standings
from equirank.plans.reports import read_rater_csv, run_job, write_rater_report
from equirank.runtime import job_folder, materialize
from equirank.sources.sinks import write_table
from equirank.sources.tables import load_session, read_table, table_path


def scored_session(spark: SparkSession, data_dir: str, **options) -> ScoredSession:
    s = load_session(spark, data_dir)
    return ScoredSession(s.forms, s.members, s.candidates, **options)


# ---------------------------------------------------------------- quality

def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_session(spark, data_dir)
    return rosters.validate_inputs(s.forms, s.members, s.candidates)


def quarantined_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolvable responses, written to their own table."""
    s = load_session(spark, data_dir)
    return materialize(cleaning.quarantined_forms(s.forms, s.members, s.candidates),
                       "quarantined_forms")


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine first (its own table), then write the cleaned ratings table."""
    quarantined_forms(spark, data_dir)
    return scored_session(spark, data_dir).clean


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_session(spark, data_dir)
    return cleaning.cleaning_audit(s.forms, s.members, s.candidates)


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_session(spark, data_dir, with_votes=True, with_rounds=True)
    return cleaning.schema_check(s.forms, s.members, s.candidates, s.votes, s.rounds)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(read_table(spark, data_dir, "rating_forms"))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_keep_last(read_table(spark, data_dir, "rating_forms"))


def orphan_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_session(spark, data_dir)
    return rosters.orphan_raters(s.forms, s.members)


def orphan_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_session(spark, data_dir)
    return rosters.orphan_candidates(s.forms, s.candidates)


def duplicate_roster_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_session(spark, data_dir)
    return rosters.duplicate_roster_keys(s.members, s.candidates)


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_session(spark, data_dir, with_rounds=True)
    return cleaning.late_submissions(s.forms, s.rounds)


def rescored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_session(spark, data_dir)
    return cleaning.rescored_pairs(s.forms, s.members, s.candidates)


def inactive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    ss = scored_session(spark, data_dir)
    return rosters.inactive_members(ss.members, ss.clean)


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    ss = scored_session(spark, data_dir)
    return rosters.unrated_candidates(ss.forms, ss.candidates, ss.clean)


def repair_rater_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forms with mistyped emails repaired to a table of their own, and tell what became of each such response."""
    s = load_session(spark, data_dir)
    path = table_path(job_folder(spark, "repaired_forms"), "rating_forms")
    write_table(repairs.repair_forms(s.forms, s.members), path)
    return repairs.repair_outcomes(spark.read.parquet(path), s.candidates)


def round_submission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_session(spark, data_dir, with_rounds=True)
    return cleaning.round_submission_summary(s.forms, s.rounds, s.members, s.candidates)


# ------------------------------------------------------------------- bias

def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).distribution


def distribution_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.distribution_pivot(scored_session(spark, data_dir).distribution)


def group_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).baseline


def pooled_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.pooled_baseline(scored_session(spark, data_dir).clean)


def rater_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).deviation


def rater_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).weights.select(
        "rater_email", "candidate_group", "deviation", "weight", "weight_hundredths")


def effective_rater_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).effective


def weight_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.weight_level_counts(scored_session(spark, data_dir).weights)


def rater_group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.rater_group_coverage(scored_session(spark, data_dir).weights)


def rater_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).rater_means


def rater_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rater report, also written as a headed CSV folder with a column per score."""
    return write_rater_report(scored_session(spark, data_dir).rater_report,
                              job_folder(spark, "rater_report"))


def rater_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rater report as its written CSV files hold it."""
    folder = job_folder(spark, "rater_report")
    write_rater_report(scored_session(spark, data_dir).rater_report, folder)
    return read_rater_csv(spark, f"{folder}/rater_report")


def bloc_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class year's marks of each candidate group against everyone else's."""
    session = scored_session(spark, data_dir)
    return bias.bloc_scoring(session.clean, session.members)


def mean_shift_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.mean_shift_normalize(scored_session(spark, data_dir).clean)


def calibrate_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrated_schedule(scored_session(spark, data_dir), QUANTILE_WEIGHTS, exact=True)


def calibrate_cutoffs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrated_schedule(scored_session(spark, data_dir), QUANTILE_WEIGHTS, exact=False)


# ---------------------------------------------------------------- scoring

def score_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).scores.select(*scoring.SCORE_COLUMNS)


def candidate_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.candidate_mean(scored_session(spark, data_dir).clean)


def candidate_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.candidate_weighted_mean(scored_session(spark, data_dir).rated)


def candidate_rater_count(spark: SparkSession, data_dir: str) -> DataFrame:
    ss = scored_session(spark, data_dir)
    return scoring.candidate_rater_count(ss.clean, ss.forms)


def approx_candidate_rater_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.approx_candidate_rater_count(read_table(spark, data_dir, "rating_forms"))


def round_span_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of every round, then answer all spans of rounds from the summaries alone."""
    path = job_folder(spark, "round_summaries")
    spans.store_rounds(read_table(spark, data_dir, "rating_forms"), path)
    return spans.span_figures(spark, path, read_table(spark, data_dir, "form_rounds"))


def candidate_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    ext = scoring.candidate_extremes(scored_session(spark, data_dir).clean)
    return ext.select("candidate_number", "lowest_score", "lowest_raters", "highest_score",
                      "highest_raters")


def extreme_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.extreme_ratings(scored_session(spark, data_dir).clean)


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    ss = scored_session(spark, data_dir)
    ext = scoring.candidate_extremes(ss.clean, ss.sound_members)
    return ext.select("candidate_number", "lowest_score", "lowest_names", "highest_score",
                      "highest_names")


def candidate_controversy(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.candidate_controversy(scored_session(spark, data_dir).clean)


def candidate_rater_list(spark: SparkSession, data_dir: str) -> DataFrame:
    ss = scored_session(spark, data_dir)
    return scoring.candidate_rater_list(ss.clean, ss.sound_members)


def weighted_mean_group_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    ss = scored_session(spark, data_dir)
    return scoring.weighted_mean_group_matched(ss.clean, ss.weights)


def extreme_raters_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    ss = scored_session(spark, data_dir)
    return ranking.extreme_raters(ss.rater_means, ss.sound_members, k)


# ---------------------------------------------------------------- ranking

def rank_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).ranks


def rank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).ranks.select("candidate_number", "weighted_score", "rank")


def rank_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).ranks.select(
        "candidate_number", "unweighted_score", "unweighted_rank")


def percentile_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).ranks.select(
        "candidate_number", "weighted_score", "percentile")


def rank_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).ranks.select(
        "candidate_number", "candidate_group", "weighted_score", "rank_by_group")


def rank_unweighted_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).ranks.select(
        "candidate_number", "candidate_group", "unweighted_score", "unweighted_rank_by_group")


def percentile_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).ranks.select(
        "candidate_number", "candidate_group", "weighted_score", "percentile_by_group")


def rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).ranks.select(
        "candidate_number", "rank", "unweighted_rank", "rank_diff", "rank_by_group",
        "unweighted_rank_by_group", "rank_diff_by_group")


def rank_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranks that each candidate could have by chance alone."""
    ss = scored_session(spark, data_dir)
    return ranges.rank_ranges(ss.rated, ss.scores, ss.ranks)


def standing_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and ranks as they stood after each rating day."""
    s = load_session(spark, data_dir, with_rounds=True)
    return standings.standing_by_round(s.forms, s.members, s.candidates, s.rounds)


def rank_panel_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading panel's entries by exact weighted mean."""
    return panel.rank_entries(read_table(spark, data_dir, "panel_scores"), read_table(spark, data_dir, "panel_readers"))


def panel_leniency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's entries ranked without their readers' leniency, which is written to a table of its own."""
    report, leniencies = panel.rank_without_leniency(
        read_table(spark, data_dir, "panel_scores"), read_table(spark, data_dir, "panel_readers"))
    write_table(leniencies, f"{job_folder(spark, 'panel_leniency')}/readers")
    return report


def top_movers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return ranking.top_movers(scored_session(spark, data_dir).ranks, k)


def approx_rank_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = scored_session(spark, data_dir).scores.select("candidate_number", "weighted_score")
    return ranking.approx_rank(scores, "weighted_score")


def summary_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).summary_overall()


def summary_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_session(spark, data_dir).summary_by_group()


# ------------------------------------------------------------------ votes

def vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes.vote_summary(read_table(spark, data_dir, "discussion_votes"))


def voter_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes.voter_conflicts(read_table(spark, data_dir, "discussion_votes"))


def blend_final_score(spark: SparkSession, data_dir: str) -> DataFrame:
    ss = scored_session(spark, data_dir)
    summary = votes.vote_summary(read_table(spark, data_dir, "discussion_votes"))
    return votes.blend_final_score(ss.scores, summary).drop(*scoring.WEIGHTED_FRACTION)


def final_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    ss = scored_session(spark, data_dir)
    summary = votes.vote_summary(read_table(spark, data_dir, "discussion_votes"))
    return votes.final_standing(votes.blend_final_score(ss.scores, summary))


# ------------------------------------------------------- report variants

def item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict job: fails on any validation finding and then writes nothing."""
    s = load_session(spark, data_dir)
    return run_job(s.forms, s.members, s.candidates, job_folder(spark, "item_report"),
                   strict=True).item_report


def item_report_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine job: unresolvable responses go to a side table, the rest is scored."""
    s = load_session(spark, data_dir)
    return run_job(s.forms, s.members, s.candidates,
                   job_folder(spark, "item_report_quarantined"), strict=False).item_report


def discussion_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discussion sheets, written as a table that keeps all text unchanged."""
    path = f"{job_folder(spark, 'discussion_sheet')}/sheets"
    write_table(discussion.discussion_sheet(scored_session(spark, data_dir)), path)
    return spark.read.parquet(path)


def calibrated_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scored_session(spark, data_dir)
    cutoffs = calibrated_schedule(base, QUANTILE_WEIGHTS, exact=True)
    schedule = schedule_rows(cutoffs)
    session = base.with_schedule(schedule, above_last=QUANTILE_WEIGHTS[-1][1])
    return rank_change_report(session, base)


def item_report_group_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scored_session(spark, data_dir)
    return rank_change_report(base.variant(weight_scope="group"), base, with_percentiles=True)


def item_report_pooled_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scored_session(spark, data_dir)
    return rank_change_report(base.variant(baseline="pooled"), base)


def incremental_round_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the session's forms into a ratings table one round at a time."""
    s = load_session(spark, data_dir)
    return incremental.incremental_round_merge(s.forms, s.members, s.candidates,
                                               job_folder(spark, "incremental_round_merge"))
