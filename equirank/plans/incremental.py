"""Maintain the ratings table round by round.

Each round's responses are merged into a table keyed by (rater_email,
candidate_number): a response replaces the stored row only if its
(submitted_at, response_id) is greater. So rounds can come in any order, and a
repeated round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.operators.cleaning import LATEST_ORDER, PAIR, read_sound_keys, scored_against, sound_keys
from equirank.sources.keyed_table import KeyedTable

RATINGS_SCHEMA = ("rater_email string, candidate_number long, candidate_group string, score long, "
                  "submitted_at timestamp, response_id long")


def ratings_table(path: str) -> KeyedTable:
    """The latest rating of each pair; a bucket holds whole candidates, so their figures can be read from few."""
    return KeyedTable(path, RATINGS_SCHEMA, PAIR, LATEST_ORDER, ("candidate_number",))


def _merge(table: KeyedTable, forms: DataFrame, rosters: tuple[DataFrame, DataFrame], form_round: int | None) -> list[int]:
    batch = forms.where(F.col("form_round").eqNullSafe(F.lit(form_round)))
    return table.merge(scored_against(batch, *rosters))


def merge_round(table: KeyedTable, forms: DataFrame, members: DataFrame, candidates: DataFrame, form_round: int | None) -> list[int]:
    """Merge the resolvable, scored responses of one round; returns the buckets written.

    Copies of a response share its round, so only the round itself is cleaned.
    """
    return _merge(table, forms, sound_keys(members, candidates), form_round)


def incremental_round_merge(forms: DataFrame, members: DataFrame, candidates: DataFrame, path: str) -> DataFrame:
    """Merge all rounds of ``forms``, one after another, into the table in ``path`` and return the table.

    The first one creates it. The rosters are read once for all rounds. The round
    numbers are a handful of values, read with one small aggregate.
    """
    table, rosters = ratings_table(path), read_sound_keys(members, candidates)
    for row in forms.select("form_round").distinct().orderBy("form_round").collect():
        _merge(table, forms, rosters, row["form_round"])
    return table.read(forms.sparkSession)
