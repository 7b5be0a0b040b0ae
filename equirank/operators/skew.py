"""A join that keeps the rows of very frequent keys where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1024


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, frequency: str, hot_keys: int = HOT_KEYS) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per ``key`` and its number of rows as ``frequency``.

    The entries of the ``hot_keys`` most frequent keys are broadcast, so the rows
    of such a key stay spread over all tasks. Only the other rows are shuffled;
    none of their keys has more than one in ``hot_keys`` of all rows.
    """
    found = lookup.drop(frequency)
    hot = lookup.orderBy(F.desc(frequency), key).limit(hot_keys).drop(frequency).withColumn("_hot", F.lit(True))
    marked = rows.join(F.broadcast(hot), key, "left")
    rest = marked.where("_hot is null").select(*rows.columns).join(found, key)
    return marked.where("_hot").drop("_hot").unionByName(rest)
