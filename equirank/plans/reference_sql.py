"""Reference SQL for the jobs, written for DuckDB over views named after the tables.

Each constant states, in plain SQL, what the job of the same name returns;
the tests run it on small inputs and compare it with the Spark job. The
SQL deliberately takes the direct route (dense pivots, plain windows), so
it is an independent statement of the result rather than a copy of the
distributed plan.
"""

from __future__ import annotations

from equirank.functions.weights import DEFAULT_SCHEDULE, QUANTILE_WEIGHTS, to_hundredths


def _weight_case(column: str) -> str:
    parts = [f"WHEN {column} <= {c} THEN {to_hundredths(w)}" for c, w in DEFAULT_SCHEDULE]
    return f"CASE {' '.join(parts)} ELSE {to_hundredths(DEFAULT_SCHEDULE[-1][1])} END"


ROSTERS = """
member_versions AS (
  SELECT member_email, count(*) AS versions FROM (SELECT DISTINCT * FROM members) GROUP BY 1),
member_copies AS (SELECT member_email, count(*) AS copies FROM members GROUP BY 1),
sound_members AS (
  SELECT DISTINCT m.member_email, m.member_name FROM members m
  JOIN member_versions v USING (member_email)
  WHERE v.versions = 1 AND m.member_email IS NOT NULL),
cand_versions AS (
  SELECT candidate_number, count(*) AS versions,
         count(*) FILTER (WHERE candidate_group IS NULL) AS null_groups
  FROM (SELECT DISTINCT * FROM candidates) GROUP BY 1),
sound_candidates AS (
  SELECT DISTINCT c.candidate_number, c.candidate_name, c.candidate_group FROM candidates c
  JOIN cand_versions v USING (candidate_number)
  WHERE v.versions = 1 AND v.null_groups = 0 AND c.candidate_number IS NOT NULL)
"""

RESOLVED = ROSTERS + """,
responses AS (SELECT DISTINCT * FROM rating_forms),
resolved AS (
  SELECT r.*, sc.candidate_group,
    CASE WHEN r.rater_email IS NULL THEN 'null_rater'
         WHEN sm.member_email IS NULL THEN 'unknown_rater'
         WHEN r.candidate_number IS NULL THEN 'null_candidate'
         WHEN sc.candidate_number IS NULL THEN 'unknown_candidate' END AS reason
  FROM responses r
  LEFT JOIN sound_members sm ON r.rater_email = sm.member_email
  LEFT JOIN sound_candidates sc ON r.candidate_number = sc.candidate_number)
"""

CLEAN = RESOLVED + """,
clean AS (
  SELECT rater_email, candidate_number, candidate_group, score, submitted_at, response_id
  FROM (SELECT *, row_number() OVER (PARTITION BY rater_email, candidate_number
                                     ORDER BY submitted_at DESC, response_id DESC) AS rn
        FROM resolved WHERE reason IS NULL AND score IS NOT NULL)
  WHERE rn = 1)
"""

BIAS = CLEAN + f""",
dist AS (
  SELECT rater_email, candidate_group, score, count(*) AS ratings,
         count(*) / sum(count(*)) OVER (PARTITION BY rater_email, candidate_group) AS share
  FROM clean GROUP BY rater_email, candidate_group, score),
rg AS (SELECT rater_email, candidate_group, sum(ratings) AS num_ratings FROM dist GROUP BY 1, 2),
group_raters AS (SELECT candidate_group, count(*) AS raters FROM rg GROUP BY 1),
levels AS (SELECT DISTINCT candidate_group, score FROM dist),
baseline AS (
  SELECT d.candidate_group, d.score, sum(d.share) / any_value(g.raters) AS baseline,
         any_value(g.raters) AS raters
  FROM dist d JOIN group_raters g USING (candidate_group) GROUP BY 1, 2),
dense AS (
  SELECT rg.rater_email, rg.candidate_group, l.score, coalesce(d.share, 0.0) AS share
  FROM rg JOIN levels l USING (candidate_group)
  LEFT JOIN dist d ON d.rater_email = rg.rater_email
    AND d.candidate_group = rg.candidate_group AND d.score = l.score),
deviation AS (
  SELECT x.rater_email, x.candidate_group, round(sum(abs(x.share - b.baseline)), 9) AS deviation,
         any_value(rg.num_ratings) AS num_ratings
  FROM dense x JOIN baseline b USING (candidate_group, score)
  JOIN rg ON rg.rater_email = x.rater_email AND rg.candidate_group = x.candidate_group
  GROUP BY 1, 2),
weights AS (
  SELECT rater_email, candidate_group, deviation, num_ratings,
         {_weight_case('deviation')} AS weight_hundredths FROM deviation),
effective AS (
  SELECT rater_email, count(*) AS groups, sum(weight_hundredths) AS effective_hundredths,
         sum(num_ratings) AS num_ratings FROM weights GROUP BY 1)
"""

SCORES = BIAS + """,
rated AS (SELECT c.*, e.effective_hundredths AS e FROM clean c JOIN effective e USING (rater_email)),
lows AS (
  SELECT r.candidate_number, min(r.rater_email) AS lowest_rater FROM rated r
  JOIN (SELECT candidate_number, min(score) AS s FROM rated GROUP BY 1) m
    ON r.candidate_number = m.candidate_number AND r.score = m.s GROUP BY 1),
highs AS (
  SELECT r.candidate_number, min(r.rater_email) AS highest_rater FROM rated r
  JOIN (SELECT candidate_number, max(score) AS s FROM rated GROUP BY 1) m
    ON r.candidate_number = m.candidate_number AND r.score = m.s GROUP BY 1),
scores AS (
  SELECT a.*, lows.lowest_rater, highs.highest_rater FROM (
    SELECT candidate_number, any_value(candidate_group) AS candidate_group,
           sum(score * e)::DOUBLE / sum(e)::DOUBLE AS weighted_score,
           avg(score) AS unweighted_score, count(*) AS num_raters,
           min(score) AS lowest_score, max(score) AS highest_score
    FROM rated GROUP BY candidate_number) a
  JOIN lows USING (candidate_number) JOIN highs USING (candidate_number))
"""

RANKS = SCORES + """,
ranks AS (
  SELECT candidate_number, candidate_group, weighted_score, unweighted_score,
    rank() OVER (ORDER BY weighted_score DESC) AS rank,
    rank() OVER (ORDER BY unweighted_score DESC) AS unweighted_rank,
    (2 * (rank() OVER (ORDER BY weighted_score) - 1)
       + count(*) OVER (PARTITION BY weighted_score) + 1)
      / (2.0 * count(*) OVER ()) AS percentile,
    rank() OVER (PARTITION BY candidate_group ORDER BY weighted_score DESC) AS rank_by_group,
    rank() OVER (PARTITION BY candidate_group ORDER BY unweighted_score DESC)
      AS unweighted_rank_by_group,
    (2 * (rank() OVER (PARTITION BY candidate_group ORDER BY weighted_score) - 1)
       + count(*) OVER (PARTITION BY candidate_group, weighted_score) + 1)
      / (2.0 * count(*) OVER (PARTITION BY candidate_group)) AS percentile_by_group
  FROM scores)
"""

VOTES = """
vote_summary AS (
  SELECT candidate_number,
    count(*) FILTER (WHERE vote = 1) AS votes_for,
    count(*) FILTER (WHERE vote = 0) AS votes_neutral,
    count(*) FILTER (WHERE vote = -1) AS votes_against,
    count(*) FILTER (WHERE vote IS NULL OR vote NOT IN (-1, 0, 1)) AS invalid,
    avg(vote) FILTER (WHERE vote IN (-1, 0, 1)) AS mean_vote
  FROM (SELECT DISTINCT * FROM discussion_votes) GROUP BY candidate_number)
"""

BLEND = RANKS + "," + VOTES + """,
blend AS (
  SELECT s.candidate_number, s.candidate_group, s.weighted_score, v.mean_vote,
    (s.weighted_score - 1) / 4 AS rating_part, (v.mean_vote + 1) / 2 AS vote_part,
    2.0 / 3.0 * ((s.weighted_score - 1) / 4) + 1.0 / 3.0 * ((v.mean_vote + 1) / 2) AS final_score
  FROM scores s LEFT JOIN vote_summary v USING (candidate_number))
"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


VALIDATE_INPUTS_SQL = """
SELECT 'unknown_rater' AS "check", rater_email AS key, count(*) AS occurrences
FROM rating_forms WHERE rater_email IS NULL
   OR rater_email NOT IN (SELECT member_email FROM members WHERE member_email IS NOT NULL)
GROUP BY rater_email
UNION ALL
SELECT 'unknown_candidate', CAST(candidate_number AS VARCHAR), count(*)
FROM rating_forms WHERE candidate_number IS NULL
   OR candidate_number NOT IN (SELECT candidate_number FROM candidates
                               WHERE candidate_number IS NOT NULL)
GROUP BY candidate_number
UNION ALL
SELECT 'repeated_member', member_email, count(*) FROM members GROUP BY member_email
HAVING count(*) > 1
UNION ALL
SELECT 'repeated_candidate', CAST(candidate_number AS VARCHAR), count(*) FROM candidates
GROUP BY candidate_number HAVING count(*) > 1
UNION ALL
SELECT 'null_group', CAST(candidate_number AS VARCHAR), count(*) FROM candidates
GROUP BY candidate_number HAVING count(*) FILTER (WHERE candidate_group IS NULL) > 0
"""

QUARANTINED_FORMS_SQL = _with(RESOLVED, """
SELECT response_id, reason, rater_email, candidate_number, score, submitted_at
FROM resolved WHERE reason IS NOT NULL""")

CLEAN_RATINGS_SQL = _with(CLEAN, "SELECT * FROM clean")

CLEANING_AUDIT_SQL = _with(CLEAN, """
SELECT (SELECT count(*) FROM rating_forms) AS rows_read,
  (SELECT count(*) FROM rating_forms) - (SELECT count(DISTINCT response_id) FROM rating_forms)
    AS repeated_deliveries,
  (SELECT count(*) FROM resolved WHERE reason IS NOT NULL) AS quarantined,
  (SELECT count(*) FROM resolved WHERE reason IS NULL AND score IS NULL) AS incomplete,
  (SELECT count(*) FROM resolved WHERE reason IS NULL AND score IS NOT NULL)
    - (SELECT count(*) FROM clean) AS superseded,
  (SELECT count(*) FROM clean) AS kept""")

DROP_INCOMPLETE_SQL = """
SELECT * FROM rating_forms
WHERE rater_email IS NOT NULL AND candidate_number IS NOT NULL AND score IS NOT NULL"""

DEDUP_KEEP_LAST_SQL = """
SELECT response_id, submitted_at, received_at, rater_email, candidate_number, score, form_round,
       notes
FROM (SELECT *, row_number() OVER (PARTITION BY rater_email, candidate_number
                                   ORDER BY submitted_at DESC, response_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM rating_forms)
      WHERE rater_email IS NOT NULL AND candidate_number IS NOT NULL AND score IS NOT NULL)
WHERE rn = 1"""

ORPHAN_RATERS_SQL = """
SELECT rater_email, count(DISTINCT response_id) AS responses, min(submitted_at) AS first_submitted_at
FROM rating_forms
WHERE rater_email IS NULL
   OR rater_email NOT IN (SELECT member_email FROM members WHERE member_email IS NOT NULL)
GROUP BY rater_email"""

ORPHAN_CANDIDATES_SQL = """
SELECT candidate_number, count(DISTINCT response_id) AS responses,
       count(DISTINCT rater_email) AS raters, min(submitted_at) AS first_submitted_at
FROM rating_forms
WHERE candidate_number IS NULL
   OR candidate_number NOT IN (SELECT candidate_number FROM candidates
                               WHERE candidate_number IS NOT NULL)
GROUP BY candidate_number"""

DUPLICATE_ROSTER_KEYS_SQL = """
SELECT 'members' AS table_name, c.member_email AS key, c.copies, v.versions
FROM (SELECT member_email, count(*) AS copies FROM members GROUP BY 1 HAVING count(*) >= 2) c
JOIN (SELECT member_email, count(*) AS versions FROM (SELECT DISTINCT * FROM members) GROUP BY 1) v
  USING (member_email)
UNION ALL
SELECT 'candidates', CAST(c.candidate_number AS VARCHAR), c.copies, v.versions
FROM (SELECT candidate_number, count(*) AS copies FROM candidates GROUP BY 1
      HAVING count(*) >= 2) c
JOIN (SELECT candidate_number, count(*) AS versions FROM (SELECT DISTINCT * FROM candidates)
      GROUP BY 1) v USING (candidate_number)"""

LATE_SUBMISSIONS_SQL = """
SELECT f.response_id, f.form_round, f.rater_email, f.candidate_number, f.submitted_at,
       r.closes_at,
       CAST(floor((epoch_us(f.submitted_at) - epoch_us(r.closes_at)) / 60000000.0) AS BIGINT)
         AS minutes_late,
       CAST(floor((epoch_us(f.received_at) - epoch_us(f.submitted_at)) / 60000000.0) AS BIGINT)
         AS arrival_delay_minutes
FROM (SELECT DISTINCT * FROM rating_forms) f JOIN form_rounds r ON f.form_round = r.round_no
WHERE f.submitted_at > r.closes_at"""

RESCORED_PAIRS_SQL = _with(RESOLVED, """
SELECT rater_email, candidate_number, count(*) AS submissions,
  arg_min(score, (submitted_at, response_id)) AS first_score,
  arg_max(score, (submitted_at, response_id)) AS final_score,
  count(DISTINCT score) AS distinct_scores,
  arg_min(score, (submitted_at, response_id)) <> arg_max(score, (submitted_at, response_id))
    AS changed
FROM resolved WHERE reason IS NULL AND score IS NOT NULL
GROUP BY rater_email, candidate_number HAVING count(*) >= 2""")

INACTIVE_MEMBERS_SQL = _with(CLEAN, """
SELECT v.member_email,
  CASE WHEN v.versions = 1 THEN (SELECT any_value(m.member_name) FROM members m
                                 WHERE m.member_email = v.member_email) END AS member_name,
  v.versions > 1 AS conflicting
FROM member_versions v
WHERE v.member_email NOT IN (SELECT rater_email FROM clean)""")

UNRATED_CANDIDATES_SQL = _with(CLEAN, """
SELECT v.candidate_number, s.candidate_name, s.candidate_group,
  CASE WHEN s.candidate_number IS NULL THEN 'unsound' ELSE 'no_ratings' END AS reason,
  (SELECT count(DISTINCT f.response_id) FROM rating_forms f
   WHERE f.candidate_number = v.candidate_number) AS responses
FROM cand_versions v LEFT JOIN sound_candidates s USING (candidate_number)
WHERE v.candidate_number NOT IN (SELECT candidate_number FROM clean)""")

ROUND_SUBMISSION_SUMMARY_SQL = _with(RESOLVED, """
SELECT r.round_no, r.label,
  count(x.response_id) AS responses,
  count(DISTINCT x.rater_email) AS raters,
  count(x.response_id) FILTER (WHERE x.submitted_at > r.closes_at) AS late,
  count(x.response_id) FILTER (WHERE x.score IS NULL) AS incomplete,
  count(x.response_id) FILTER (WHERE x.reason IS NOT NULL) AS quarantined,
  avg(x.score) FILTER (WHERE x.reason IS NULL) AS mean_score
FROM form_rounds r LEFT JOIN resolved x ON x.form_round = r.round_no
GROUP BY r.round_no, r.label""")

SCORE_DISTRIBUTION_SQL = _with(BIAS, "SELECT rater_email, candidate_group, score, ratings, share FROM dist")

DISTRIBUTION_PIVOT_SQL = _with(BIAS, """
SELECT rater_email, candidate_group,
  coalesce(max(share) FILTER (WHERE score = 1), 0.0) AS share_1,
  coalesce(max(share) FILTER (WHERE score = 2), 0.0) AS share_2,
  coalesce(max(share) FILTER (WHERE score = 3), 0.0) AS share_3,
  coalesce(max(share) FILTER (WHERE score = 4), 0.0) AS share_4,
  coalesce(max(share) FILTER (WHERE score = 5), 0.0) AS share_5,
  coalesce(sum(share) FILTER (WHERE score NOT IN (1, 2, 3, 4, 5)), 0.0) AS other_share
FROM dist GROUP BY rater_email, candidate_group""")

GROUP_BASELINE_SQL = _with(BIAS, "SELECT candidate_group, score, baseline, raters FROM baseline")

POOLED_BASELINE_SQL = _with(CLEAN, """
SELECT candidate_group, score, count(*) AS ratings,
  sum(count(*)) OVER (PARTITION BY candidate_group) AS total,
  count(*) / sum(count(*)) OVER (PARTITION BY candidate_group) AS baseline
FROM clean GROUP BY candidate_group, score""")

RATER_DEVIATION_SQL = _with(BIAS, "SELECT rater_email, candidate_group, deviation, num_ratings FROM deviation")

RATER_WEIGHTS_SQL = _with(BIAS, """
SELECT rater_email, candidate_group, deviation, weight_hundredths / 100.0 AS weight,
       weight_hundredths FROM weights""")

EFFECTIVE_RATER_WEIGHT_SQL = _with(BIAS, """
SELECT rater_email, groups, effective_hundredths / 100.0 AS effective_weight,
       effective_hundredths, num_ratings FROM effective""")

WEIGHT_LEVEL_COUNTS_SQL = _with(BIAS, """
SELECT candidate_group, weight_hundredths / 100.0 AS weight, count(*) AS rows,
       count(DISTINCT rater_email) AS raters, avg(deviation) AS mean_deviation
FROM weights GROUP BY candidate_group, weight_hundredths
UNION ALL
SELECT NULL, weight_hundredths / 100.0, count(*), count(DISTINCT rater_email), avg(deviation)
FROM weights GROUP BY weight_hundredths""")

RATER_GROUP_COVERAGE_SQL = _with(BIAS, """
SELECT rater_email, count(*) AS groups, sum(num_ratings) AS num_ratings,
  map_from_entries(list(struct_pack(k := candidate_group, v := num_ratings)
                        ORDER BY candidate_group)) AS group_ratings,
  sum(weight_hundredths) AS effective_hundredths,
  sum(num_ratings * weight_hundredths) / sum(num_ratings) AS matched_hundredths,
  sum(weight_hundredths) / (sum(num_ratings * weight_hundredths) / sum(num_ratings)) AS inflation
FROM weights GROUP BY rater_email""")

RATER_MEAN_SQL = _with(CLEAN, """
SELECT rater_email, avg(score) AS avg_score, count(*) AS num_ratings, min(score) AS min_score,
       max(score) AS max_score
FROM clean GROUP BY rater_email""")

MEAN_SHIFT_NORMALIZE_SQL = _with(CLEAN, """
, x AS (
  SELECT c.*, avg(score) OVER (PARTITION BY rater_email, candidate_group) AS rg_mean,
         count(*) OVER (PARTITION BY rater_email) AS r_n
  FROM clean c)
SELECT candidate_number, any_value(candidate_group) AS candidate_group,
  avg(CASE WHEN candidate_group <> '2' AND r_n >= 10 THEN score - rg_mean + 3 ELSE score END)
    AS mean_shifted_score,
  count(*) AS num_raters,
  count(*) FILTER (WHERE candidate_group <> '2' AND r_n >= 10) AS shifted_raters
FROM x GROUP BY candidate_number""")

SCORE_ITEMS_SQL = _with(SCORES, """
SELECT candidate_number, candidate_group, weighted_score, unweighted_score, num_raters,
       lowest_score, lowest_rater, highest_score, highest_rater FROM scores""")

CANDIDATE_MEAN_SQL = _with(CLEAN, """
SELECT candidate_number, any_value(candidate_group) AS candidate_group,
       avg(score) AS unweighted_score, count(*) AS num_raters, sum(score) AS score_sum
FROM clean GROUP BY candidate_number""")

CANDIDATE_WEIGHTED_MEAN_SQL = _with(SCORES, """
SELECT candidate_number, sum(score * e)::DOUBLE / sum(e)::DOUBLE AS weighted_score,
       sum(score * e) AS weighted_sum, sum(e) AS weight_sum
FROM rated GROUP BY candidate_number""")

CANDIDATE_RATER_COUNT_SQL = _with(CLEAN, """
SELECT c.candidate_number, c.num_raters,
  (SELECT count(DISTINCT f.response_id) FROM rating_forms f
   WHERE f.candidate_number = c.candidate_number) AS raw_responses,
  (SELECT count(DISTINCT f.rater_email) FROM rating_forms f
   WHERE f.candidate_number = c.candidate_number) AS raw_emails
FROM (SELECT candidate_number, count(DISTINCT rater_email) AS num_raters FROM clean
      GROUP BY 1) c""")

CANDIDATE_EXTREMES_SQL = _with(CLEAN, """
, m AS (SELECT candidate_number, min(score) AS lo, max(score) AS hi FROM clean GROUP BY 1)
SELECT m.candidate_number, m.lo AS lowest_score,
  list(DISTINCT c.rater_email ORDER BY c.rater_email) FILTER (WHERE c.score = m.lo)
    AS lowest_raters,
  m.hi AS highest_score,
  list(DISTINCT c.rater_email ORDER BY c.rater_email) FILTER (WHERE c.score = m.hi)
    AS highest_raters
FROM m JOIN clean c USING (candidate_number) GROUP BY m.candidate_number, m.lo, m.hi""")

EXTREME_RATINGS_SQL = _with(CLEAN, """
, m AS (SELECT candidate_number, min(score) AS lo, max(score) AS hi FROM clean GROUP BY 1)
SELECT c.rater_email, c.candidate_number, c.score, c.score = m.lo AS is_lowest,
       c.score = m.hi AS is_highest
FROM clean c JOIN m USING (candidate_number) WHERE c.score = m.lo OR c.score = m.hi""")

RESOLVE_NAMES_SQL = _with(CLEAN, """
, m AS (SELECT candidate_number, min(score) AS lo, max(score) AS hi FROM clean GROUP BY 1)
SELECT m.candidate_number, m.lo AS lowest_score,
  list(s.member_name ORDER BY c.rater_email) FILTER (WHERE c.score = m.lo) AS lowest_names,
  m.hi AS highest_score,
  list(s.member_name ORDER BY c.rater_email) FILTER (WHERE c.score = m.hi) AS highest_names
FROM m JOIN clean c USING (candidate_number)
LEFT JOIN sound_members s ON s.member_email = c.rater_email
GROUP BY m.candidate_number, m.lo, m.hi""")

CANDIDATE_CONTROVERSY_SQL = _with(CLEAN, """
SELECT candidate_number, stddev_samp(score) AS score_stddev, count(*) AS num_raters,
       avg(score) AS unweighted_score
FROM clean GROUP BY candidate_number""")

CANDIDATE_RATER_LIST_SQL = _with(CLEAN, """
SELECT c.candidate_number, list(c.rater_email ORDER BY c.rater_email) AS raters,
       list(s.member_name ORDER BY c.rater_email) AS names, count(*) AS num_raters
FROM clean c LEFT JOIN sound_members s ON s.member_email = c.rater_email
GROUP BY c.candidate_number""")

WEIGHTED_MEAN_GROUP_MATCHED_SQL = _with(BIAS, """
SELECT c.candidate_number, any_value(c.candidate_group) AS candidate_group,
  sum(c.score * w.weight_hundredths)::DOUBLE / sum(w.weight_hundredths)::DOUBLE AS weighted_score,
  sum(c.score * w.weight_hundredths) AS weighted_sum, sum(w.weight_hundredths) AS weight_sum
FROM clean c JOIN weights w USING (rater_email, candidate_group)
GROUP BY c.candidate_number""")

EXTREME_RATERS_TOPK_SQL = _with(CLEAN, """
, rm AS (
  SELECT c.rater_email, any_value(s.member_name) AS member_name, avg(c.score) AS avg_score,
         count(*) AS num_ratings
  FROM clean c LEFT JOIN sound_members s ON s.member_email = c.rater_email
  GROUP BY c.rater_email)
SELECT * FROM (
  SELECT 'lowest' AS side, row_number() OVER (ORDER BY avg_score, rater_email) AS position,
         rater_email, member_name, avg_score, num_ratings FROM rm)
WHERE position <= 5
UNION ALL
SELECT * FROM (
  SELECT 'highest' AS side, row_number() OVER (ORDER BY avg_score DESC, rater_email) AS position,
         rater_email, member_name, avg_score, num_ratings FROM rm)
WHERE position <= 5""")

RANK_ITEMS_SQL = _with(RANKS, """
SELECT candidate_number, candidate_group, weighted_score, unweighted_score, rank,
       unweighted_rank, unweighted_rank - rank AS rank_diff, percentile, rank_by_group,
       unweighted_rank_by_group, unweighted_rank_by_group - rank_by_group AS rank_diff_by_group,
       percentile_by_group
FROM ranks""")

RANK_WEIGHTED_SQL = _with(RANKS, "SELECT candidate_number, weighted_score, rank FROM ranks")
RANK_UNWEIGHTED_SQL = _with(RANKS, "SELECT candidate_number, unweighted_score, unweighted_rank FROM ranks")
PERCENTILE_OVERALL_SQL = _with(RANKS, "SELECT candidate_number, weighted_score, percentile FROM ranks")
RANK_BY_GROUP_SQL = _with(RANKS, """
SELECT candidate_number, candidate_group, weighted_score, rank_by_group FROM ranks""")
RANK_UNWEIGHTED_BY_GROUP_SQL = _with(RANKS, """
SELECT candidate_number, candidate_group, unweighted_score, unweighted_rank_by_group FROM ranks""")
PERCENTILE_BY_GROUP_SQL = _with(RANKS, """
SELECT candidate_number, candidate_group, weighted_score, percentile_by_group FROM ranks""")
RANK_SHIFT_SQL = _with(RANKS, """
SELECT candidate_number, rank, unweighted_rank, unweighted_rank - rank AS rank_diff, rank_by_group,
       unweighted_rank_by_group, unweighted_rank_by_group - rank_by_group AS rank_diff_by_group
FROM ranks""")

TOP_MOVERS_SQL = _with(RANKS, """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY abs(unweighted_rank - rank) DESC, candidate_number)
           AS position,
         candidate_number, candidate_group, rank, unweighted_rank, unweighted_rank - rank AS rank_diff
  FROM ranks)
WHERE position <= 20""")

SUMMARY_OVERALL_SQL = _with(SCORES, """
SELECT count(*) AS candidates, coalesce(sum(num_raters), 0) AS ratings,
       avg(weighted_score) AS mean_weighted, avg(unweighted_score) AS mean_unweighted
FROM scores""")

SUMMARY_BY_GROUP_SQL = _with(SCORES, """
SELECT candidate_group, count(*) AS candidates, sum(num_raters) AS ratings,
       avg(weighted_score) AS mean_weighted, avg(unweighted_score) AS mean_unweighted
FROM scores GROUP BY candidate_group""")

VOTER_CONFLICTS_SQL = """
SELECT candidate_number, voter_email, count(*) AS votes, count(DISTINCT vote) AS distinct_votes,
  arg_min(vote, (cast_at, vote_id)) AS first_vote, arg_max(vote, (cast_at, vote_id)) AS last_vote
FROM (SELECT DISTINCT * FROM discussion_votes) WHERE vote IN (-1, 0, 1)
GROUP BY candidate_number, voter_email HAVING count(DISTINCT vote) > 1"""

VOTE_SUMMARY_SQL = _with(VOTES, "SELECT * FROM vote_summary")

BLEND_FINAL_SCORE_SQL = _with(BLEND, "SELECT * FROM blend")

FINAL_STANDING_SQL = _with(BLEND, """
, kept AS (SELECT *, round(final_score, 12) AS k FROM blend WHERE final_score IS NOT NULL)
SELECT k.candidate_number, k.candidate_group, k.final_score,
  rank() OVER (ORDER BY k.k DESC) AS final_rank,
  rank() OVER (PARTITION BY k.candidate_group ORDER BY k.k DESC) AS final_rank_by_group,
  (2 * (rank() OVER (ORDER BY k.k) - 1) + count(*) OVER (PARTITION BY k.k) + 1)
    / (2.0 * count(*) OVER ()) AS final_percentile,
  r.rank
FROM kept k LEFT JOIN ranks r USING (candidate_number)""")

ITEM_REPORT_QUARANTINED_SQL = _with(RANKS, """
SELECT s.candidate_number, s.weighted_score, c.candidate_name, s.candidate_group, s.num_raters,
  s.unweighted_score, lo.member_name AS lowest_rater, s.lowest_score,
  hi.member_name AS highest_rater, s.highest_score, r.rank, r.unweighted_rank,
  r.unweighted_rank - r.rank AS rank_diff, r.percentile, r.rank_by_group,
  r.percentile_by_group, r.unweighted_rank_by_group,
  r.unweighted_rank_by_group - r.rank_by_group AS rank_diff_by_group
FROM scores s JOIN ranks r USING (candidate_number)
LEFT JOIN sound_candidates c USING (candidate_number)
LEFT JOIN sound_members lo ON lo.member_email = s.lowest_rater
LEFT JOIN sound_members hi ON hi.member_email = s.highest_rater""")

APPROX_CANDIDATE_RATER_COUNT_EXACT_SQL = """
SELECT candidate_number, count(DISTINCT rater_email)::DOUBLE AS estimated_raters
FROM rating_forms WHERE candidate_number IS NOT NULL GROUP BY candidate_number"""

_Q = ", ".join(str(q) for q, _ in QUANTILE_WEIGHTS)
CALIBRATE_CUTOFFS_SQL = _with(BIAS, f"""
, cuts AS (SELECT quantile_cont(deviation, [{_Q}]) AS c FROM deviation)
SELECT unnest([{_Q}]::DOUBLE[]) AS quantile, unnest(c) AS cutoff,
       unnest([{", ".join(str(w) for _, w in QUANTILE_WEIGHTS)}]::DOUBLE[]) AS weight
FROM cuts""")


def _variant_ranks(scores_cte: str, with_percentiles: bool) -> str:
    pct = """,
  (2 * (rank() OVER (ORDER BY v.ws) - 1) + count(*) OVER (PARTITION BY v.ws) + 1)
    / (2.0 * count(*) OVER ()) AS percentile,
  (2 * (rank() OVER (PARTITION BY v.g ORDER BY v.ws) - 1)
     + count(*) OVER (PARTITION BY v.g, v.ws) + 1)
    / (2.0 * count(*) OVER (PARTITION BY v.g)) AS percentile_by_group""" if with_percentiles else ""
    return f"""
SELECT v.candidate_number, v.g AS candidate_group, v.ws AS weighted_score,
  rank() OVER (ORDER BY v.ws DESC) AS rank,
  rank() OVER (PARTITION BY v.g ORDER BY v.ws DESC) AS rank_by_group{pct},
  r.rank - rank() OVER (ORDER BY v.ws DESC) AS rank_change
FROM {scores_cte} v JOIN ranks r USING (candidate_number)"""


ITEM_REPORT_GROUP_MATCHED_SQL = _with(RANKS + """,
gm AS (
  SELECT c.candidate_number, any_value(c.candidate_group) AS g,
    sum(c.score * w.weight_hundredths)::DOUBLE / sum(w.weight_hundredths)::DOUBLE AS ws
  FROM clean c JOIN weights w USING (rater_email, candidate_group)
  GROUP BY c.candidate_number)
""", _variant_ranks("gm", True))

ITEM_REPORT_POOLED_BASELINE_SQL = _with(RANKS + f""",
pooled AS (
  SELECT candidate_group, score,
    count(*) / sum(count(*)) OVER (PARTITION BY candidate_group) AS baseline
  FROM clean GROUP BY candidate_group, score),
pdev AS (
  SELECT x.rater_email, x.candidate_group,
    round(sum(abs(x.share - p.baseline)), 9) AS deviation
  FROM dense x JOIN pooled p USING (candidate_group, score) GROUP BY 1, 2),
peff AS (
  SELECT rater_email, sum({_weight_case('deviation')}) AS e FROM pdev GROUP BY 1),
pscores AS (
  SELECT c.candidate_number, any_value(c.candidate_group) AS g,
    sum(c.score * p.e)::DOUBLE / sum(p.e)::DOUBLE AS ws
  FROM clean c JOIN peff p USING (rater_email) GROUP BY c.candidate_number)
""", _variant_ranks("pscores", False))

_CALIBRATED_CASE = " ".join(
    f"WHEN d.deviation <= cuts.c[{i + 1}] THEN {to_hundredths(w)}"
    for i, (_, w) in enumerate(QUANTILE_WEIGHTS))

CALIBRATED_ITEM_REPORT_SQL = _with(RANKS + f""",
cuts AS (SELECT quantile_cont(deviation, [{_Q}]) AS c FROM deviation),
ceff AS (
  SELECT d.rater_email,
    sum(CASE {_CALIBRATED_CASE} ELSE {to_hundredths(QUANTILE_WEIGHTS[-1][1])} END) AS e
  FROM deviation d CROSS JOIN cuts GROUP BY d.rater_email),
cscores AS (
  SELECT c.candidate_number, any_value(c.candidate_group) AS g,
    sum(c.score * x.e)::DOUBLE / sum(x.e)::DOUBLE AS ws
  FROM clean c JOIN ceff x USING (rater_email) GROUP BY c.candidate_number)
""", _variant_ranks("cscores", False))

RATER_REPORT_SQL = _with(SCORES + """,
rmeans AS (SELECT rater_email, avg(score) AS avg_score FROM clean GROUP BY 1)
""", """
SELECT w.rater_email, w.candidate_group,
  (SELECT map_from_entries(list(struct_pack(k := d.score, v := d.share)))
   FROM dist d WHERE d.rater_email = w.rater_email AND d.candidate_group = w.candidate_group)
    AS shares,
  w.num_ratings, w.deviation, w.weight_hundredths / 100.0 AS weight, m.avg_score
FROM weights w JOIN rmeans m USING (rater_email)""")


BLOC_SCORING_SQL = _with(CLEAN + """,
rated AS (SELECT c.*, y.class_year FROM clean c
  JOIN (SELECT member_email, max(class_year) class_year FROM members GROUP BY 1) y ON y.member_email = c.rater_email),
gaps AS (SELECT a.*, a.score - (SELECT avg(b.score) FROM rated b WHERE b.candidate_number = a.candidate_number
    AND b.class_year IS DISTINCT FROM a.class_year) gap
  FROM rated a WHERE class_year IS NOT NULL)""", """
SELECT class_year, candidate_group, count(*) num_ratings, count(DISTINCT rater_email) num_raters,
  avg(score) avg_score, round(avg(gap), 9) avg_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY class_year, candidate_group""")

# Exact while an entry's weights sum to less than 10^12: fractions then differ by more than 10^-24.
RANK_RANGES_SQL = _with(RANKS + """,
spread AS (
  SELECT sqrt(sum((c.score - s.unweighted_score) ** 2) / nullif(count(*) - count(DISTINCT c.candidate_number), 0)) AS spread
  FROM clean c JOIN scores s USING (candidate_number)),
margins AS (
  SELECT candidate_number, 1.96 * (SELECT spread FROM spread) * sqrt(sum(e * e)) / sum(e) AS margin
  FROM rated GROUP BY candidate_number),
bounds AS (
  SELECT candidate_number, weighted_score, weighted_score - margin AS low_score, weighted_score + margin AS high_score, rank
  FROM ranks JOIN margins USING (candidate_number))
""", """
SELECT *, 1 + (SELECT count(*) FROM bounds o WHERE o.low_score > b.high_score + 1e-9) AS best_rank,
  (SELECT count(*) FROM bounds) - (SELECT count(*) FROM bounds o WHERE o.high_score < b.low_score - 1e-9) AS worst_rank
FROM bounds b""")

REPAIR_RATER_EMAILS_SQL = _with(RESOLVED + """,
plain AS (
  SELECT DISTINCT member_email, translate(trim(member_email, E' \\t\\r\\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
  FROM members),
matches AS (
  SELECT plain, max(member_email) AS matched_email FROM plain GROUP BY plain
  HAVING count(*) = 1 AND max(member_email) IN (SELECT member_email FROM sound_members)),
repaired AS (
  SELECT r.*, m.matched_email, coalesce(m.matched_email, r.rater_email) AS email FROM resolved r LEFT JOIN matches m
    ON r.reason = 'unknown_rater'
    AND m.plain = translate(trim(r.rater_email, E' \\t\\r\\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')),
usable AS (
  SELECT * FROM repaired WHERE score IS NOT NULL AND candidate_number IN (SELECT candidate_number FROM sound_candidates)),
latest AS (SELECT email, candidate_number, arg_max(response_id, (submitted_at, response_id)) AS winner FROM usable GROUP BY ALL),
earlier AS (
  SELECT email, candidate_number, arg_max(score, (submitted_at, response_id)) AS previous FROM usable WHERE reason IS NULL GROUP BY ALL)
""", """
SELECT response_id, rater_email, matched_email, candidate_number, score,
  CASE WHEN matched_email IS NULL THEN 'unmatched' WHEN winner IS NULL OR score IS NULL THEN 'dropped'
       WHEN winner = response_id THEN 'counted' ELSE 'superseded' END AS outcome,
  CASE WHEN matched_email IS NOT NULL AND score IS NOT NULL AND winner = response_id THEN previous END AS previous_score
FROM repaired LEFT JOIN latest USING (email, candidate_number) LEFT JOIN earlier USING (email, candidate_number)
WHERE reason = 'unknown_rater'""")

DISCUSSION_SHEET_SQL = _with(RANKS + """,
names AS (
  SELECT candidate_number, list(member_name ORDER BY rater_email) AS names
  FROM clean JOIN sound_members ON rater_email = member_email GROUP BY candidate_number),
comments AS (
  SELECT candidate_number,
    list({'member_name': member_name, 'score': score, 'note': notes} ORDER BY submitted_at, response_id) AS comments
  FROM resolved JOIN sound_members ON rater_email = member_email
  WHERE reason IS NULL AND regexp_matches(notes, '[^ \\t\\r\\n]') GROUP BY candidate_number)
""", """
SELECT s.candidate_number, candidate_name, s.candidate_group, rank, s.weighted_score, s.unweighted_score,
  low.member_name AS lowest_rater, lowest_score, high.member_name AS highest_rater, highest_score, names,
  coalesce(comments, []) AS comments
FROM scores s JOIN ranks USING (candidate_number) JOIN sound_candidates USING (candidate_number)
JOIN names USING (candidate_number) LEFT JOIN comments USING (candidate_number)
LEFT JOIN sound_members low ON low.member_email = lowest_rater
LEFT JOIN sound_members high ON high.member_email = highest_rater""")

RANK_PANEL_ENTRIES_SQL = """
WITH last AS (
  SELECT reader_id, entry_number, arg_max(score, score_id) score FROM panel_scores
  WHERE score IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT entry_number, sum(score * weight_units)::BIGINT weighted_sum, sum(weight_units)::BIGINT weight_sum
  FROM last JOIN panel_readers USING (reader_id) WHERE weight_units >= 1 GROUP BY ALL),
scored AS (
  SELECT *, weighted_sum::DOUBLE / weight_sum::DOUBLE weighted_score,
    (weighted_sum::HUGEINT * 1000000000000000000000000::HUGEINT) // weight_sum exact FROM sums)
SELECT entry_number, weighted_sum, weight_sum, weighted_score, rank() OVER (ORDER BY exact DESC) "rank",
  count(*) OVER (PARTITION BY exact) equal_fractions, count(*) OVER (PARTITION BY weighted_score) equal_doubles
FROM scored"""


def schema_check_sql(columns: dict[str, list[str]]) -> str:
    """Per-column null and domain profile, one UNION ALL branch per column."""
    invalid = {
        ("rating_forms", "score"): "score NOT BETWEEN 1 AND 5",
        ("rating_forms", "form_round"): "form_round NOT IN (SELECT round_no FROM form_rounds)",
        ("candidates", "candidate_group"): "candidate_group NOT IN ('0', '1', '2')",
        ("discussion_votes", "vote"): "vote NOT IN (-1, 0, 1)",
    }
    parts = []
    for table, cols in columns.items():
        for c in cols:
            bad = invalid.get((table, c))
            inv = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {bad})" if bad else "0"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {inv} AS invalid "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


SCHEMA_CHECK_SQL = schema_check_sql({
    "rating_forms": ["response_id", "submitted_at", "received_at", "rater_email",
                     "candidate_number", "score", "form_round", "notes"],
    "members": ["member_email", "member_name", "class_year"],
    "candidates": ["candidate_number", "candidate_name", "candidate_group"],
    "discussion_votes": ["vote_id", "candidate_number", "voter_email", "vote", "cast_at"],
})

# Job name -> reference SQL; jobs without an exact statement have no entry.
BY_JOB = {
    "bloc_scoring": BLOC_SCORING_SQL,
    "rank_panel_entries": RANK_PANEL_ENTRIES_SQL,
    "rank_ranges": RANK_RANGES_SQL,
    "repair_rater_emails": REPAIR_RATER_EMAILS_SQL,
    "discussion_sheet": DISCUSSION_SHEET_SQL,
    "validate_inputs": VALIDATE_INPUTS_SQL,
    "quarantined_forms": QUARANTINED_FORMS_SQL,
    "clean_ratings": CLEAN_RATINGS_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "schema_check": SCHEMA_CHECK_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "dedup_keep_last": DEDUP_KEEP_LAST_SQL,
    "orphan_raters": ORPHAN_RATERS_SQL,
    "orphan_candidates": ORPHAN_CANDIDATES_SQL,
    "duplicate_roster_keys": DUPLICATE_ROSTER_KEYS_SQL,
    "late_submissions": LATE_SUBMISSIONS_SQL,
    "rescored_pairs": RESCORED_PAIRS_SQL,
    "inactive_members": INACTIVE_MEMBERS_SQL,
    "unrated_candidates": UNRATED_CANDIDATES_SQL,
    "round_submission_summary": ROUND_SUBMISSION_SUMMARY_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "distribution_pivot": DISTRIBUTION_PIVOT_SQL,
    "group_baseline": GROUP_BASELINE_SQL,
    "pooled_baseline": POOLED_BASELINE_SQL,
    "rater_deviation": RATER_DEVIATION_SQL,
    "rater_weights": RATER_WEIGHTS_SQL,
    "effective_rater_weight": EFFECTIVE_RATER_WEIGHT_SQL,
    "weight_level_counts": WEIGHT_LEVEL_COUNTS_SQL,
    "rater_mean": RATER_MEAN_SQL,
    "rater_group_coverage": RATER_GROUP_COVERAGE_SQL,
    "mean_shift_normalize": MEAN_SHIFT_NORMALIZE_SQL,
    "calibrate_cutoffs": CALIBRATE_CUTOFFS_SQL,
    "score_items": SCORE_ITEMS_SQL,
    "candidate_mean": CANDIDATE_MEAN_SQL,
    "candidate_weighted_mean": CANDIDATE_WEIGHTED_MEAN_SQL,
    "candidate_rater_count": CANDIDATE_RATER_COUNT_SQL,
    "candidate_extremes": CANDIDATE_EXTREMES_SQL,
    "extreme_ratings": EXTREME_RATINGS_SQL,
    "resolve_names": RESOLVE_NAMES_SQL,
    "candidate_controversy": CANDIDATE_CONTROVERSY_SQL,
    "candidate_rater_list": CANDIDATE_RATER_LIST_SQL,
    "weighted_mean_group_matched": WEIGHTED_MEAN_GROUP_MATCHED_SQL,
    "extreme_raters_topk": EXTREME_RATERS_TOPK_SQL,
    "rank_items": RANK_ITEMS_SQL,
    "rank_weighted": RANK_WEIGHTED_SQL,
    "rank_unweighted": RANK_UNWEIGHTED_SQL,
    "percentile_overall": PERCENTILE_OVERALL_SQL,
    "rank_by_group": RANK_BY_GROUP_SQL,
    "rank_unweighted_by_group": RANK_UNWEIGHTED_BY_GROUP_SQL,
    "percentile_by_group": PERCENTILE_BY_GROUP_SQL,
    "rank_shift": RANK_SHIFT_SQL,
    "top_movers": TOP_MOVERS_SQL,
    "summary_overall": SUMMARY_OVERALL_SQL,
    "summary_by_group": SUMMARY_BY_GROUP_SQL,
    "vote_summary": VOTE_SUMMARY_SQL,
    "voter_conflicts": VOTER_CONFLICTS_SQL,
    "blend_final_score": BLEND_FINAL_SCORE_SQL,
    "final_standing": FINAL_STANDING_SQL,
    "item_report_quarantined": ITEM_REPORT_QUARANTINED_SQL,
    "item_report_group_matched": ITEM_REPORT_GROUP_MATCHED_SQL,
    "item_report_pooled_baseline": ITEM_REPORT_POOLED_BASELINE_SQL,
    "calibrated_item_report": CALIBRATED_ITEM_REPORT_SQL,
    "rater_report": RATER_REPORT_SQL,
}
