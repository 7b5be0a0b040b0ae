"""Shards of near-equal size that never split equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.runtime import materialize

GROUP_BITS = 16
CELLS = 1024


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all ``sizes``."""
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cut_runs(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_runs(sizes: list[int], capacity: int) -> list[int]:
    """Where each run starts when every run takes as many sizes as fit."""
    starts, held = [0], 0
    for at, size in enumerate(sizes):
        if held + size > capacity:
            starts.append(at)
            held = 0
        held += size
    return starts


def even_runs(sizes: list[int], shards: int) -> list[int]:
    """Where each of ``shards`` contiguous runs starts: none over the smallest capacity, and all near the average.

    Each run ends where it comes closest to an equal part of what is left, as
    long as the rest still fits the later runs and leaves each of them a size.
    With fewer sizes than ``shards`` there are only as many runs.
    """
    shards = min(shards, len(sizes))
    capacity, sums = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    # The runs that each remainder takes at least, from the last size to the first.
    needed, stop = [0] * (len(sizes) + 1), len(sizes)
    for at in range(len(sizes) - 1, -1, -1):
        while sums[stop] - sums[at] > capacity:
            stop -= 1
        needed[at] = needed[stop] + 1
    starts = []
    at = 0
    for later in range(shards - 1, -1, -1):
        starts.append(at)
        last = min(bisect_right(sums, sums[at] + capacity) - 1, len(sizes) - later)
        wanted = sums[at] + (sums[-1] - sums[at]) / (later + 1)
        end = min(max(bisect_left(sums, wanted), at + 1), last)
        if end > at + 1 and wanted - sums[end - 1] < sums[end] - wanted:
            end -= 1
        while needed[end] > later:
            end += 1
        at = end
    return starts


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes.

    A row's size is the UTF-8 length of its text plus one (a null text has no
    bytes). Rows are grouped by the upper bits of their text's CRC-32, so equal
    texts are in one group; the groups, in order of those bits, are the atomic
    sizes of a minimax contiguous partition. There are 2^16 groups at most,
    whatever the number of rows, and only their sizes reach the driver. No shard
    is empty unless there are fewer groups than shards. A text
    with more than a shard's share of all bytes makes its shard that large.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (from 0
    without gaps in each shard; in no promised order). Nulls and repeated rows
    get a place like any other row; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumns({"group": F.shiftright("text_crc32", 32 - GROUP_BITS).cast("int"),
                      "cell": F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(CELLS)).cast("int"),
                      "row": F.monotonically_increasing_id()}),
        "text_sizes")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").collect()
    sizes = [group["size"] for group in groups]
    starts = [groups[at]["group"] for at in even_runs(sizes, shards)]
    shard = sum(((F.col("group") >= start).cast("int") for start in starts[1:]), F.lit(0))
    placed = rows.withColumn("shard", shard)

    # Slots: rows are numbered within small cells, which follow one another in a shard.
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("shard", "cell").agg(F.count("*").alias("rows"))
             .select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("row"))
    return (placed.withColumn("number", number).join(F.broadcast(cells), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot")))
