"""The whole rating job on three headed CSV files or folders: scores, members and candidates.

The scores have no times, so a rater's last row for a candidate counts: last in
its file, and in the last file by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equirank.plans.reports import JobResult, run_job
from equirank.sources.csv_forms import read_csv_table
from equirank.sources.tables import CANDIDATES, MEMBERS, RATING_FORMS

SCORES = T.StructType([MEMBERS["member_email"], RATING_FORMS["candidate_number"], RATING_FORMS["score"]])
ROSTER = T.StructType([MEMBERS["member_email"], MEMBERS["member_name"]])


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The scores as form responses whose ``response_id`` grows in file order."""
    return read_csv_table(spark, path, SCORES, null_token="", order="response_id").select(
        *[F.col({"rater_email": "member_email"}.get(field.name, field.name)).alias(field.name)
          if field.name in ("response_id", "rater_email", "candidate_number", "score")
          else F.lit(None).cast(field.dataType).alias(field.name) for field in RATING_FORMS])


def run_csv_job(spark: SparkSession, scores: str, members: str, candidates: str, out_dir: str) -> JobResult:
    """Validate, clean, score and rank the files' content and write both reports below ``out_dir``.

    Raises ``CsvParseError`` for a field that does not parse, and
    ``InputValidationError`` with all violations; nothing is written then. An
    empty field is a null; all other text is taken as it stands.
    """
    roster = read_csv_table(spark, members, ROSTER, null_token="").withColumn("class_year", F.lit(None).cast("int"))
    return run_job(read_scores(spark, scores), roster, read_csv_table(spark, candidates, CANDIDATES, null_token=""),
                   out_dir, strict=True)
