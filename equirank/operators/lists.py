"""Ordered lists per key that no single task has to sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_lists(rows: DataFrame, key: str, order: Sequence[str], fields: Sequence[str], name: str) -> DataFrame:
    """One row per ``key`` with its rows as the array ``name`` of structs (``order`` and ``fields``), sorted by ``order``.

    The rows are spread over ranges of (``key``, ``order``), so a key with very
    many rows covers several ranges. Each range is sorted on its own, and a key's
    sorted ranges are then put one after another. ``rows`` is read twice, once to
    find the ranges.
    """
    ranges = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    entry = F.struct(*order, *fields)
    parts = ranges.groupBy(key, "_range").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    return parts.groupBy(key).agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("_range", "_entries")))["_entries"]).alias(name))
