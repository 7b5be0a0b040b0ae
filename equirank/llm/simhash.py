"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints at ``MAX_BITS`` or fewer differing bits are linked. One 32-bit half
of two linked fingerprints then differs in one bit at most. The anchors of a
half are the words of a Hamming code on its low 31 bits, with the last bit free:
every half is within one bit of an anchor (the covering radius). A half is
copied to every anchor within that radius plus one bit, 17 at most, so two
linked fingerprints always meet at an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.llm.components import connected_components
from equirank.llm.tables import keep_rows, text_key
from equirank.llm.texts import documents, split_words, text_slices
from equirank.llm.tiles import tie_rows, whole_tiles
from equirank.runtime import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
TILE_ROWS = 4096
HASH_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; zero for a text without words."""
    words = split_words(text, lower=True)
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) >= shingle_words else [b" ".join(words)])
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BLOCK):
        block = hashes[start:start + HASH_BLOCK].view(np.uint8)
        votes += np.unpackbits(block, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fingerprint`` (64 bits as a signed long) of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "text_key", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return documents(docs).withColumn("text_key", text_key()).mapInArrow(
        run, f"doc_id {kind}, text_key long, fingerprint long")


def _flips() -> np.ndarray:
    """For each syndrome of a half, the bit flips that lead to an anchor within two bits.

    Unused places repeat the first flip of the row.
    """
    free = 1 << 31
    table = []
    for syndrome in range(32):
        near = [0] if not syndrome else [1 << (syndrome - 1)]
        near += [near[0] | free]
        near += [1 << (a - 1) | 1 << ((a ^ syndrome) - 1) for a in range(1, 32) if a < a ^ syndrome and syndrome]
        table.append(near + [near[0]] * (17 - len(near)))
    return np.array(table, np.uint32)


FLIPS = _flips()


def anchors(halves: np.ndarray) -> np.ndarray:
    """The anchors within two bits of each 32-bit half, one row per half (some repeated)."""
    syndrome = np.zeros(len(halves), np.uint32)
    for bit in range(31):
        syndrome ^= (halves >> np.uint32(bit) & np.uint32(1)) * np.uint32(bit + 1)
    return halves[:, None] ^ FLIPS[syndrome]


def _at_anchors(prints: DataFrame) -> DataFrame:
    """``anchor`` (which half, and the anchor's bits) and ``fingerprint``, a row for each copy."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for half in (0, 1):
                found = anchors((values >> np.uint64(32 * half)).astype(np.uint32))
                fresh = np.ones(found.shape, bool)
                fresh[:, 2:] = found[:, 2:] != found[:, :1]
                key = (found.astype(np.int64) | half << 32)[fresh]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(np.repeat(values, fresh.sum(axis=1)).view(np.int64))], ["anchor", "fingerprint"])

    return prints.mapInArrow(run, "anchor long, fingerprint long")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(node, other)`` links that connect all distinct fingerprints within ``max_bits`` (3 at most).

    An anchor with over TILE_ROWS fingerprints is dealt out in tiles: its rows
    fall into parts by hash, and each pair of parts is one tile. So no task
    holds a whole crowded anchor, and every pair still meets.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors cover 0 to 3 differing bits")
    placed = _at_anchors(prints)
    crowded = (placed.groupBy("anchor").agg(F.count("*").alias("rows")).where(F.col("rows") > TILE_ROWS)
               .select("anchor", F.ceil(F.col("rows") / (TILE_ROWS // 2)).alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiled = (placed.join(materialize(crowded, "crowded_anchors"), "anchor", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("anchor", "fingerprint", "parts", part.alias("part"), other.alias("with"))
             .select("fingerprint", F.when(F.col("parts") == 1, F.col("anchor")).otherwise(
                 F.xxhash64("anchor", F.least("part", "with"), F.greatest("part", "with"))).alias("tile")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            one, other = tie_rows(table.column("tile").to_numpy(),
                                  lambda a, b: np.bitwise_count(values[a] ^ values[b]) <= max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[one].view(np.int64)), pa.array(values[other].view(np.int64))], ["node", "other"])

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "node long, other long")


def group_rows(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint`` and ``first`` of every row.

    ``first`` names the row that stands for the row's group: the smallest
    ``doc_id`` (a null one only where there is no other), then the smallest key.
    """
    rows = materialize(fingerprints(docs, shingle_words), "fingerprints")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min(name).alias("first")), "distinct_fingerprints")
    reach = connected_components(near_links(prints.select("fingerprint"), max_bits))
    named = (prints.join(reach, prints["fingerprint"] == reach["node"], "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    groups = named.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "first")
    return rows.join(groups, "fingerprint")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-duplicates of every row: ``doc_id``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over linked
    fingerprints, the row's own included; it is null only where all those ids
    are. ``fingerprint`` is in 16 hexadecimal digits. A null text counts as
    empty; texts without words have fingerprint zero and are linked like any
    other. Rows with the same fingerprint, such as copies, are compared once.
    """
    return group_rows(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest ``doc_id``.

    Of several texts with that id the one with the smallest hash stays, and a
    group whose ids are all null keeps one of its rows.
    """
    first = (group_rows(docs, shingle_words, max_bits)
             .where(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))
             .groupBy("doc_id", "text_key").agg(F.count("*").alias("copies")))
    return keep_rows(docs, materialize(first, "kept_documents"))
