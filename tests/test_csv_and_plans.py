"""CSV exports and the shape of the physical plans."""

import os
import tempfile

import pytest

from equirank.plans import jobs
from equirank.sources.csv_forms import CsvParseError, read_form_csv

HEADER = "notes,score,rater_email,received_at,form_round,response_id,candidate_number,submitted_at"


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_binds_by_header_and_reads_null_token(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rows: a note with a comma, a doubled quote and a line break.
    write(folder, "a.csv", HEADER + "\r\n"
          '"says ""hi"",\nthen left",3," a@x\t",2026-01-18T17:00:01.000001+00:00,1,10,5,'
          "2026-01-18T17:00:00.000000+00:00\r\n"
          "N/A,N/A,b@x,2026-01-18T17:00:01.000001+00:00,1,11,5,2026-01-18T17:00:00.5+00:00\r\n")
    rows = {r["response_id"]: r for r in read_form_csv(spark, folder).collect()}
    assert rows[10]["notes"] == 'says "hi",\nthen left'
    assert rows[10]["rater_email"] == " a@x\t"
    assert rows[10]["submitted_at"].microsecond == 0 and rows[10]["received_at"].microsecond == 1
    assert rows[11]["score"] is None and rows[11]["notes"] is None


def test_csv_parse_error_names_file_and_field(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "bad.csv", HEADER + "\r\n"
          "x,three,a@x,2026-01-18T17:00:01.000001+00:00,1,10,5,2026-01-18T17:00:00.000000+00:00\r\n")
    with pytest.raises(CsvParseError, match=r"bad\.csv.*'score'.*'three'"):
        read_form_csv(spark, folder)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_ratings", "score_items", "rank_items", "rater_report",
                                  "candidate_extremes", "quarantined_forms"])
def test_plans_stay_in_the_jvm(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in text


def test_ranking_has_no_single_partition_exchange(spark, small_dir):
    df = jobs.rank_items(spark, small_dir)
    df.collect()
    assert "SinglePartition" not in plan_text(df)


def test_forms_scan_reads_only_needed_columns(spark, small_dir):
    from equirank.operators import cleaning
    from equirank.sources.tables import load_session
    s = load_session(spark, small_dir)
    df = cleaning.quarantined_forms(s.forms, s.members, s.candidates)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n")
             if "rating_forms.parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[-1]
        assert "notes" not in schema and "form_round" not in schema
        assert "received_at" not in schema


def test_cleaning_deals_out_the_forms_twice(spark, small_dir):
    """Once by candidate and once by rater, whatever is counted per response and per pair; each roster once."""
    from equirank.operators import cleaning
    from equirank.sources.tables import load_session
    s, setting = load_session(spark, small_dir), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if the rosters were too large to broadcast
    try:
        text = plan_text(cleaning.cleaning_audit(s.forms, s.members, s.candidates))
    finally:
        spark.conf.set(setting, before)
    assert text.count("Exchange hashpartitioning") == 4
