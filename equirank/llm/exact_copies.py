"""Exact de-duplication of texts that may differ in white space."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equirank.llm.tables import keep_rows, text_key
from equirank.llm.texts import documents
from equirank.runtime import materialize

COUNTERS = 4096


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them each that more than 2/counters of the rows have.

    Misra-Gries: every task counts with a bounded number of counters and, when
    they run out, lowers all of them alike. The merged counts are too low by at
    most one ``counters``-th of the rows in all, so the largest ones are enough.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            found = pc.value_counts(batch.column("digest"))
            seen.update(dict(zip(found.field("values").to_pylist(), found.field("counts").to_pylist())))
            if len(seen) > counters:
                spent = seen.most_common(counters + 1)[-1][1]
                seen = Counter({digest: n - spent for digest, n in seen.items() if n > spent})
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["digest", "n"])

    return (digests.select("digest").mapInArrow(count, "digest string, n long")
            .groupBy("digest").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "digest").limit(counters).select("digest"))


def find_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Which rows have the same text, and which of them stays.

    Texts are equal when they are identical without their white space; a null
    text counts as empty, and all empty texts are equal. Of equal texts the one
    with the most characters stays, then the smallest ``doc_id`` (null first),
    then one row of several with that id. Returns, for every row, ``doc_id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_key``.

    Digests that many rows share never meet in one task: their winners are
    found by a partial aggregate and broadcast (``counters`` rows at most). All
    other groups are small and are shuffled.
    """
    rows = materialize(
        documents(docs).select(
            "doc_id", text_key().alias("text_key"), F.monotonically_increasing_id().alias("row"),
            F.char_length("text").alias("chars"),
            F.sha2(F.regexp_replace("text", r"[\x20\x09-\x0D]+", ""), 256).alias("digest")),
        "text_digests")
    order = F.struct((-F.col("chars")).alias("less"), F.col("doc_id").alias("id"), F.col("row").alias("row"))
    frequent = materialize(frequent_digests(rows, counters), "frequent_digests")
    winners = (rows.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest")
               .agg(F.min(order).alias("best"), F.count("*").alias("group_size")))
    heavy = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    light = (rows.join(F.broadcast(frequent), "digest", "left_anti")
             .select("*", F.min(order).over(group).alias("best"), F.count("*").over(group).alias("group_size")))
    return heavy.unionByName(light).select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"), "text_key")


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts (see ``find_copies``)."""
    rows = find_copies(docs, counters).groupBy("doc_id", "text_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies"))
    return keep_rows(docs, materialize(rows.where("kept"), "kept_documents"))
