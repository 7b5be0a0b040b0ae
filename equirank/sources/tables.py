"""Declared schemas of the rating session's input tables and their readers.

Every reader binds columns by name through an explicit schema, so a file
whose columns come in another order, or that carries extra columns, still
yields the declared table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATING_FORMS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("rater_email", T.StringType()),
        T.StructField("candidate_number", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("form_round", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]
)

MEMBERS = T.StructType(
    [
        T.StructField("member_email", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("class_year", T.IntegerType()),
    ]
)

CANDIDATES = T.StructType(
    [
        T.StructField("candidate_number", T.LongType()),
        T.StructField("candidate_name", T.StringType()),
        T.StructField("candidate_group", T.StringType()),
    ]
)

DISCUSSION_VOTES = T.StructType(
    [
        T.StructField("vote_id", T.LongType()),
        T.StructField("candidate_number", T.LongType()),
        T.StructField("voter_email", T.StringType()),
        T.StructField("vote", T.LongType()),
        T.StructField("cast_at", T.TimestampType()),
    ]
)

FORM_ROUNDS = T.StructType(
    [
        T.StructField("round_no", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("opens_at", T.TimestampType()),
        T.StructField("closes_at", T.TimestampType()),
    ]
)

PANEL_READERS = T.StructType(
    [
        T.StructField("reader_id", T.LongType()),
        T.StructField("weight_units", T.LongType()),
    ]
)

PANEL_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("reader_id", T.LongType()),
        T.StructField("entry_number", T.LongType()),
        T.StructField("score", T.LongType()),
    ]
)

SCHEMAS = {
    "rating_forms": RATING_FORMS,
    "members": MEMBERS,
    "candidates": CANDIDATES,
    "discussion_votes": DISCUSSION_VOTES,
    "form_rounds": FORM_ROUNDS,
    "panel_readers": PANEL_READERS,
    "panel_scores": PANEL_SCORES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one session table as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Session:
    """The raw inputs of one rating session, as lazy DataFrames."""

    forms: DataFrame
    members: DataFrame
    candidates: DataFrame
    votes: DataFrame | None = None
    rounds: DataFrame | None = None


def load_session(spark: SparkSession, data_dir: str, with_votes: bool = False,
                 with_rounds: bool = False) -> Session:
    """Load forms and both rosters, and optionally votes and rounds."""
    return Session(
        forms=read_table(spark, data_dir, "rating_forms"),
        members=read_table(spark, data_dir, "members"),
        candidates=read_table(spark, data_dir, "candidates"),
        votes=read_table(spark, data_dir, "discussion_votes") if with_votes else None,
        rounds=read_table(spark, data_dir, "form_rounds") if with_rounds else None,
    )
