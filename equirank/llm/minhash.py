"""Near-duplicate documents by the share of word shingles they have in common.

Bands of MinHash minima find candidates. Of each minimum, ``BITS`` bits are kept
and packed, so that counting differing bits estimates how similar two candidates
are; part of the bits agree by chance, which the estimate takes into account.
Sets that may be linked are then gathered and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equirank.llm.components import connected_components
from equirank.llm.tables import keep_rows, may_be_among, text_key
from equirank.llm.texts import documents, find_words, mix, text_slices
from equirank.llm.tiles import tie_rows, whole_tiles
from equirank.runtime import materialize

PERCENT = 80
# Two sets with 80% in common share a band but for one case in 20 million.
BANDS, BAND_MINIMA = 32, 4
MINIMA = BANDS * BAND_MINIMA
BITS = 2
WORDS = MINIMA * BITS // 64
# The estimate of a pair at the threshold is lower than this once in 300,000 cases.
MARGIN = 4.5
CROWD = 4096
TILE_SHINGLES = 1 << 22
COMMON_SETS = 16

_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct two-word shingles, one text after another, and where each text begins.

    A text of one word has that word as its only shingle.
    """
    words = find_words(texts, lower=True)
    hashes, edges = words.hashes(), np.concatenate(([0], np.cumsum(words.counts)))
    with np.errstate(over="ignore"):
        pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    sets = [np.unique(pairs[start:stop - 1]) if stop - start > 1 else ~hashes[start:stop]
            for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist())]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))


def signatures(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (``BANDS`` a set) and packed bits (one row of bytes a set) of sets that are not empty."""
    minima = np.empty((MINIMA, len(starts)), np.uint64)
    with np.errstate(over="ignore"):
        for at, factor in enumerate(_FACTORS):
            minima[at] = np.minimum.reduceat(shingles * factor, starts)
    minima = mix(minima)
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(starts), axis=1)
    for at in range(BAND_MINIMA):
        bands = mix(bands ^ minima[at::BAND_MINIMA])
    planes = [np.packbits((minima >> np.uint64(bit) & np.uint64(1)).astype(bool).T, axis=1) for bit in range(BITS)]
    return bands.T, np.ascontiguousarray(np.concatenate(planes, axis=1))


def most_differences(percent: int) -> int:
    """The number of differing minima up to which two sets may have ``percent`` in common."""
    chance = 2.0 ** -BITS
    agree = chance + (1 - chance) * percent / 100
    return int(MINIMA * (1 - agree) + MARGIN * np.sqrt(MINIMA * agree * (1 - agree)))


def differences(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many minima differ in their kept bits, for rows of packed signatures as 64-bit words."""
    apart = (one ^ other).reshape(len(one), BITS, one.shape[1] // BITS)
    return np.bitwise_count(np.bitwise_or.reduce(apart, axis=1)).sum(axis=1, dtype=np.int64)


def _signed_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_id`` (null without words), ``signature`` and ``bands`` of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, edges = shingle_sets(batch.column("text"))
            sizes = np.diff(edges)
            full = np.flatnonzero(sizes)
            bands, packed = signatures(shingles, edges[:-1][full]) if len(full) else (np.zeros((0, BANDS), np.uint64), [])
            with np.errstate(over="ignore"):
                names = mix(np.add.reduceat(mix(shingles), edges[:-1][full]) + sizes[full].astype(np.uint64)) if len(full) else full
            # Rows without words take nulls.
            place = np.full(len(sizes), -1)
            place[full] = np.arange(len(full))
            place = pa.array(place, mask=place < 0)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes),
                 pa.array(names.view(np.int64)).take(place),
                 pa.array([row.tobytes() for row in packed], pa.binary()).take(place), lists.take(place)],
                ["doc_id", "text_key", "n_shingles", "set_id", "signature", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return documents(docs).withColumn("text_key", text_key()).mapInArrow(
        run, f"doc_id {kind}, text_key long, n_shingles long, set_id long, signature binary, bands array<long>")


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, other)`` links that connect all sets which share a band and may have ``percent`` in common.

    The sets of a band that more than CROWD share are all tied to the smallest
    one, whatever their estimates, so that no task compares a crowd.
    """
    entries = sets.select(F.explode("bands").alias("tile"), "set_id", "signature")
    crowded = materialize(entries.groupBy("tile").agg(F.count("*").alias("sets"), F.min("set_id").alias("first"))
                          .where(F.col("sets") > CROWD).select("tile", "first"), "crowded_bands")
    most = most_differences(percent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            packed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(table.num_rows, WORDS)
            names = table.column("set_id").to_numpy()
            one, other = tie_rows(table.column("tile").to_numpy(), lambda a, b: differences(packed[a], packed[b]) <= most)
            yield pa.RecordBatch.from_arrays([pa.array(names[one]), pa.array(names[other])], ["node", "other"])

    compared = (entries.join(crowded, "tile", "left_anti").repartition("tile").sortWithinPartitions("tile")
                .mapInArrow(run, "node long, other long"))
    return compared.union(entries.join(crowded, "tile").select("set_id", "first"))


def link_sets(shingles: np.ndarray, edges: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that join all sets with ``percent`` or more in common, by full comparison.

    One set after another is compared with all others at once. Sets of the
    largest group need no turn of their own: of two sets that are not connected,
    at least one lies outside of it.
    """
    sizes = np.diff(edges)
    _, tokens = np.unique(shingles, return_inverse=True)
    group, waiting = np.arange(len(sizes)), np.ones(len(sizes), bool)
    marked = np.zeros(len(tokens) + 1, bool)
    ones, others = [], []
    while True:
        largest = np.bincount(group).argmax()
        turn = np.flatnonzero(waiting & (group != largest))
        if not len(turn):
            break
        at = turn[0]
        waiting[at] = False
        own = tokens[edges[at]:edges[at + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[tokens], edges[:-1], dtype=np.int64)
        marked[own] = False
        near = np.flatnonzero((100 * common >= percent * (sizes + sizes[at] - common)) & (group != group[at]))
        if len(near):
            # One link for each group that is met.
            _, firsts = np.unique(group[near], return_index=True)
            ones += [at] * len(firsts)
            others += near[firsts].tolist()
            group[np.isin(group, group[near])] = group[at]
    return np.array(ones, np.int64), np.array(others, np.int64)


def _full_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links within each ``tile`` of ``members`` (``tile``, ``set_id``, ``first``), from the texts of their documents."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            names, tiles = table.column("set_id").to_numpy(), table.column("tile").to_numpy()
            parts = [shingle_sets(part.column("text")) for part in text_slices(table.to_batches())]
            shingles = np.concatenate([part[0] for part in parts])
            edges = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(part[1]) for part in parts]))))
            begins = np.flatnonzero(np.diff(tiles, prepend=~tiles[:1]))
            for start, stop in zip(begins.tolist(), [*begins[1:].tolist(), len(tiles)]):
                one, other = link_sets(shingles[edges[start]:edges[stop]], edges[start:stop + 1] - edges[start], percent)
                if len(one):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[start + one]), pa.array(names[start + other])], ["node", "other"])

    named = members.select("tile", "set_id", "first.doc_id", "first.text_key")
    texts = may_be_among(documents(docs).withColumn("text_key", text_key()), named, ["doc_id", "text_key"])
    # The named texts grow with the table, so they are never broadcast.
    named = named.withColumnsRenamed({"doc_id": "first_id", "text_key": "first_key"}).hint("merge")
    return (texts.join(named, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")))
            .select("tile", "set_id", "text").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "node long, other long"))


def _set_groups(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that are linked with another one.

    Sets that may be linked are compared in one tile as long as they have no
    more than TILE_SHINGLES shingles. Larger groups are dealt out in parts that
    have a few sets in common. That joins nearly all of a large group of copies;
    what it leaves apart from the largest group meets every part afterwards.
    """
    reach = connected_components(candidate_links(sets, percent)).withColumnRenamed("node", "set_id")
    found = sets.join(reach, "set_id").select("component", "set_id", "first", "n_shingles")
    sizes = found.groupBy("component").agg(
        F.count("*").alias("sets"), F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("parts"))
    members = materialize(found.join(sizes, "component").drop("n_shingles"), "possible_copies")
    home, every = F.array(F.pmod(F.xxhash64("set_id"), F.col("parts"))), F.sequence(F.lit(0), F.col("parts") - 1).cast("array<long>")

    def compare(dealt: DataFrame, everywhere: Column) -> DataFrame:
        parts = F.explode(F.when(everywhere, every).otherwise(home))
        tiles = dealt.withColumn("part", parts).select(F.xxhash64("component", "part").alias("tile"), "set_id", "first")
        return materialize(_full_links(docs, tiles, percent), "copy_links")

    common = F.pmod(F.xxhash64("set_id", F.lit("common")), F.ceil(F.col("sets") / COMMON_SETS)) == 0
    links = compare(members, (F.col("parts") > 1) & common)
    joined = connected_components(links)
    split = members.where("parts > 1")
    if split.isEmpty():
        return joined
    groups = split.join(joined.select(F.col("node").alias("set_id"), F.col("component").alias("joined")), "set_id", "left").withColumn(
        "joined", F.coalesce("joined", "set_id"))
    largest = (groups.groupBy("component", "joined").agg(F.count("*").alias("size"))
               .groupBy("component").agg(F.max_by("joined", F.struct("size", "joined")).alias("largest")))
    apart = materialize(groups.join(largest, "component"), "split_copies")
    return connected_components(links.union(compare(apart, F.col("joined") != F.col("largest"))))


def group_rows(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``first`` of every row.

    ``first`` names the row that stands for the row's group: the smallest
    ``doc_id`` (a null one only where there is no other), then the smallest key.
    A row without words stands for itself.
    """
    rows = materialize(_signed_sets(docs), "signed_sets")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    sets = materialize(
        rows.where("set_id is not null").groupBy("set_id")
        .agg(F.min(F.struct(name.alias("first"), "n_shingles", "signature", "bands")).alias("set"))
        .select("set_id", "set.*"), "distinct_sets")
    reach = _set_groups(docs, sets, percent).withColumnRenamed("node", "set_id")
    named = sets.select("set_id", "first").join(reach, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    groups = named.select("set_id", "component").join(smallest, "component").select("set_id", "first")
    return (rows.select("doc_id", "text_key", "n_shingles", "set_id").join(groups, "set_id", "left")
            .withColumn("first", F.coalesce("first", name)).drop("set_id"))


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The group of near-duplicates of every row: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two rows are linked when their texts have ``percent`` of all their distinct
    two-word shingles in common. ``component_id`` is the smallest ``doc_id`` that
    can be reached over links, the row's own included (null only where all those
    ids are), and the rows with that id are ``kept``. A null text counts as
    empty; a text without words has no shingles and is linked with nothing. An
    empty table gives an empty result.
    """
    return group_rows(docs, percent).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates; texts without words stay, one of each id."""
    first = (group_rows(docs, percent)
             .where(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))
             .groupBy("doc_id", "text_key").agg(F.count("*").alias("copies")))
    return keep_rows(docs, materialize(first, "kept_documents"))
