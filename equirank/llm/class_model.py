"""A class-based bigram language model.

Every word has a class, and a text's probability is the product, over its
tokens, of the probability of the token's class after the class before it and
of the token within its class. Classes come from exchange clustering, in which
every word that is not rare moves on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.llm.texts import Words, documents, find_words, mix, text_slices
from equirank.runtime import materialize

CLASSES = 32
MAX_SWEEPS = 20
# Words with so many tokens are clustered one by one, rarer and unknown ones by
# their last three bytes, a final full stop or comma left out.
MIN_COUNT = 20
# Units are the end of a text, then the endings, then the words in order of their hash.
END = 0
ENDING_UNITS = 1023
FIRST_WORD = 1 + ENDING_UNITS
# So many of the most frequent words get their first class one by one, the others with their ending.
START_WORDS = 1024
# So many units are weighed against the classes at once.
PART_UNITS = 4096
# Sweeps go on while they raise the log-likelihood of a token by more than this.
TOLERANCE = 1e-3


def word_endings(words: Words) -> np.ndarray:
    """The unit of each word's last three bytes."""
    ending = np.zeros(len(words.starts), np.uint64)
    ends = words.ends - np.isin(words.data[words.ends - 1], list(b".,"))
    for back in (1, 2, 3):
        inside = ends - back >= words.starts
        ending[inside] = ending[inside] << np.uint64(8) | words.data[(ends - back)[inside]]
    return (mix(ending) % np.uint64(ENDING_UNITS)).astype(np.int32) + 1


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash), ``ending`` and ``n``, its number of tokens, for all words of ``texts``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"), lower=True)
            hashes, first, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(word_endings(words)[first]), pa.array(counts)],
                ["word", "ending", "n"])

    return (texts.select("text").mapInArrow(run, "word long, ending int, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words in order of their hash, with their counts."""

    hashes: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return place, self.hashes[place] == hashes


def code_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every text as units, an END last, with what the frequent words give.

    ``known`` counts its frequent words and ``log_counts`` sums log10(n + 1)
    over them; ``rare`` has the hashes of its other words.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"), lower=True)
            hashes, edges = words.hashes(), np.concatenate(([0], np.cumsum(words.counts)))
            place, found = vocabulary.find(hashes)
            units = word_endings(words)
            units[found] = FIRST_WORD + place[found]
            logs = np.zeros(len(hashes))
            logs[found] = np.log10(vocabulary.counts[place[found]] + 1)
            add = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[edges])
            known = add(found)
            rare = np.concatenate(([0], np.cumsum(words.counts - known))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(known.astype(np.int64)), pa.array(add(logs)),
                 pa.ListArray.from_arrays(pa.array((edges + np.arange(len(edges))).astype(np.int32)),
                                          pa.array(np.insert(units, edges[1:], END).astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~found].view(np.int64)))],
                ["doc_id", "held_out", "known", "log_counts", "units", "rare"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, held_out boolean, known long, log_counts double, "
                                 "units array<int>, rare array<long>")


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every unit with the one before it; a text starts after an END."""
    units = batch.column("units").flatten().to_numpy()
    return np.concatenate(([END], units[:-1]))[:len(units)], units


def count_neighbours(coded: DataFrame, groups: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` groups follows each other one; ``groups`` has the group of each unit."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            left, right = _pairs(batch)
            total += np.bincount(groups[left].astype(np.int64) * size + groups[right], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.astype(np.int32)), pa.array(total[found])], ["pair", "n"])

    rows = (coded.select("units").mapInArrow(run, "pair int, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(size * size, np.int64)
    counts[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(size, size)


def _entropy(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _likelihood(table: np.ndarray) -> float:
    """The part of the log-likelihood that depends on the classes."""
    return _entropy(table).sum() - _entropy(table.sum(axis=0)).sum() - _entropy(table.sum(axis=1)).sum()


def exchange_gains(table: np.ndarray, after: np.ndarray, before: np.ndarray, own: np.ndarray) -> np.ndarray:
    """What a unit adds to the log-likelihood in every class, up to a constant.

    ``table`` counts class bigrams without the unit, ``after`` and ``before`` the
    classes next to it, and ``own`` the unit next to itself. Leading axes are for
    several units, each with a table of its own.
    """
    plain, own = _entropy(table), np.asarray(own)[..., None]
    gain = (_entropy(table + after[..., None, :]) - plain).sum(axis=-1)
    gain += (_entropy(table + before[..., :, None]) - plain).sum(axis=-2)
    # The unit's own row and column cross in one cell.
    here = np.diagonal(table, axis1=-2, axis2=-1)
    gain += _entropy(here + after + before + own) - _entropy(here + after) - _entropy(here + before) + _entropy(here)
    # Classes that the unit's neighbours are in gain tokens wherever it goes; that part is equal for all.
    rows, columns = table.sum(axis=-1), table.sum(axis=-2)
    gain -= _entropy(rows + after.sum(axis=-1, keepdims=True) + before + own) - _entropy(rows + before)
    gain -= _entropy(columns + before.sum(axis=-1, keepdims=True) + after + own) - _entropy(columns + after)
    return gain


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = MAX_SWEEPS) -> np.ndarray:
    """The class of each unit, by exchange clustering.

    ``pairs[a, b]`` counts b after a. Each unit in turn, most frequent first,
    moves to the class that makes the class bigrams likeliest, until a whole
    sweep moves none. At the start the most frequent units have a class each
    and the others follow in turn.
    """
    pairs = pairs.astype(np.float64)
    order = np.argsort(-(pairs.sum(axis=0) + pairs.sum(axis=1)), kind="stable")
    owner = np.empty(len(pairs), np.int64)
    owner[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[owner]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = False
        for unit in order:
            after, before, own = pairs[unit] @ member, pairs[:, unit] @ member, pairs[unit, unit]
            if not after.any() and not before.any():
                continue
            home = owner[unit]
            after[home] -= own
            before[home] -= own
            table[home] -= after
            table[:, home] -= before
            table[home, home] -= own
            gain = exchange_gains(table, after, before, own)
            best = int(np.argmax(gain))
            best = best if gain[best] > gain[home] + 1e-6 else home
            table[best] += after
            table[:, best] += before
            table[best, best] += own
            if best != home:
                member[unit, home], member[unit, best], owner[unit], moved = 0, 1, best, True
        if not moved:
            break
    return owner


def pack_numbers(numbers: np.ndarray) -> bytes:
    """32-bit numbers by byte planes: small ones leave three planes of zeros, which compress to nothing."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def count_contexts(coded: DataFrame, owner: np.ndarray, classes: int) -> DataFrame:
    """How often each class stands next to each unit, over all texts.

    Every unit has a row of counts: for the classes after it, for those before
    it, and one for the unit next to itself. PART_UNITS units make a ``part``.
    A row of the result has one task's counts for a part that are not zero, as
    packed steps from one ``cell`` of the part to the next and packed ``counts``.
    """
    width = 2 * classes + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = _pairs(batch)
            same = left == right
            ahead, behind = left[~same], right[~same]
            for units, column in ((ahead, owner[behind]), (behind, classes + owner[ahead].astype(np.int32)),
                                  (left[same], 2 * classes)):
                cells, counts = np.unique(units.astype(np.int64) * width + column, return_counts=True)
                part = cells // (PART_UNITS * width)
                parts, first = np.unique(part, return_index=True)
                steps = np.diff(cells, prepend=0)
                steps[first] = cells[first] - parts * PART_UNITS * width
                edges = [*first.tolist(), len(cells)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts.astype(np.int32)), *(pa.array(
                        [pack_numbers(values[start:stop]) for start, stop in zip(edges, edges[1:])], pa.binary())
                        for values in (steps, counts))], ["part", "steps", "counts"])

    return coded.select("units").mapInArrow(count, "part int, steps binary, counts binary")


def find_moves(coded: DataFrame, owner: np.ndarray, table: np.ndarray) -> pa.Table:
    """The units that fit another class better while all others stay: ``unit``, ``class`` and ``gain``.

    A task adds up the counts of one part after another.
    """
    classes = len(table)
    width = 2 * classes + 1

    def choose(units: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        after, before, own = rows[:, :classes], rows[:, classes:-1], rows[:, -1]
        each, home = np.arange(len(units)), owner[units]
        rest = np.repeat(table[None].astype(np.float64), len(units), axis=0)
        rest[each, home] -= after
        rest[each, :, home] -= before
        rest[each, home, home] -= own
        gains = exchange_gains(rest, after, before, own)
        best = gains.argmax(axis=1)
        gain = gains[each, best] - gains[each, home]
        moves = gain > 1e-6
        return pa.RecordBatch.from_arrays(
            [pa.array(units[moves].astype(np.int32)), pa.array(best[moves].astype(np.int32)), pa.array(gain[moves])],
            ["unit", "class", "gain"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part, packed in groupby(rows, itemgetter(0)):
            total = np.zeros(PART_UNITS * width)
            for _, steps, counts in packed:
                total[np.cumsum(unpack_numbers(steps), dtype=np.int64)] += unpack_numbers(counts)
            total = total.reshape(PART_UNITS, width)
            seen = np.flatnonzero(total.any(axis=1))
            for at in range(0, len(seen), 256):
                yield choose(part * PART_UNITS + seen[at:at + 256], total[seen[at:at + 256]])

    return (count_contexts(coded, owner, classes).repartition("part").sortWithinPartitions("part")
            .mapInArrow(run, "unit int, class int, gain double").toArrow())


def refine_classes(coded: DataFrame, owner: np.ndarray, classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """Exchange clustering of all units at once, from the classes in ``owner``; also returns the class bigrams.

    In a sweep every unit chooses its class while the others stay. Units that
    move together can spoil each other's gain: if the likelihood does not rise,
    only the half with the largest gains moves, and so on.
    """
    table = count_neighbours(coded, owner, classes)
    rise = np.inf
    while rise > TOLERANCE * table.sum():
        moves = find_moves(coded, owner, table)
        order = np.argsort(-moves["gain"].to_numpy(), kind="stable")
        units, targets = moves["unit"].to_numpy()[order], moves["class"].to_numpy()[order]
        rise = 0
        while len(units) and rise <= 0:
            moved = owner.copy()
            moved[units] = targets
            found = count_neighbours(coded, moved, classes)
            rise = _likelihood(found) - _likelihood(table)
            units, targets = units[:len(units) // 2], targets[:len(targets) // 2]
        if rise > 0:
            owner, table = moved, found
    return owner, table


def transition_logs(pairs: np.ndarray, owner: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """log10 of the probability of each class after each other, mixed with its own share as one more count."""
    member = np.eye(classes)[owner]
    table = member.T @ pairs @ member
    share = (table.sum(axis=0) + 1) / (table.sum() + classes)
    return np.log10((table + share) / (table.sum(axis=1, keepdims=True) + 1))


def score_texts(docs: DataFrame, held_out: str = "pmod(crc32(cast(doc_id as string)), 7) = 2",
                classes: int = CLASSES) -> DataFrame:
    """The log10 probability of every whole text under a model of the texts that are not held out.

    A text's tokens are its words in lower case (A-Z only), then one end. Within
    its class a word has the probability (n + 1) / (tokens + words + 1), n being
    its count in training; the one left over is for any unknown word. Returns,
    per row, ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (the same counts without
    classes), ``score`` and ``perplexity``. A null text counts as empty: an end
    alone. A null ``doc_id`` is not held out. Repeated rows count and are
    returned as often as they come.
    """
    texts = documents(docs).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    words = materialize(count_words(texts.where("not held_out")), "word_counts")
    trained = texts.where("not held_out").count()
    by_ending = words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
    tokens = sum(row["n"] for row in by_ending) + trained
    types = sum(row["types"] for row in by_ending) + (trained > 0)
    often = F.col("n") >= MIN_COUNT
    frequent = words.where(often).toArrow()
    hashes, counts, endings = (frequent[name].to_numpy() for name in ("word", "n", "ending"))
    hashes = hashes.view(np.uint64)
    order = np.argsort(hashes)
    hashes, counts, endings = hashes[order], counts[order], endings[order]
    vocabulary = Vocabulary(hashes, counts)

    coded = materialize(
        code_texts(texts, vocabulary).withColumn("row", F.monotonically_increasing_id()), "coded_texts")
    training = coded.where("not held_out")
    start = np.concatenate((np.arange(FIRST_WORD), endings)).astype(np.int32)
    top = np.lexsort((hashes, -counts))[:START_WORDS]
    start[FIRST_WORD + top] = FIRST_WORD + np.arange(len(top))
    first = exchange_classes(count_neighbours(training, start, FIRST_WORD + START_WORDS), classes)
    owner, table = refine_classes(training, first[start].astype(np.min_scalar_type(classes)), classes)
    after = transition_logs(table, np.arange(classes), classes)

    # Tokens and distinct words of each unit, then of each class.
    n, kinds = np.zeros(len(owner)), np.ones(len(owner))
    kinds[:FIRST_WORD] = 0
    n[END], kinds[END] = trained, trained > 0
    for row in by_ending:
        n[row["ending"]], kinds[row["ending"]] = row["n"], row["types"]
    np.subtract.at(n, endings, counts)
    np.subtract.at(kinds, endings, 1)
    n[FIRST_WORD:] = counts
    size = np.log10(np.bincount(owner, n, classes) + np.bincount(owner, kinds, classes) + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("units")
            found = owner[units.flatten().to_numpy()]
            logs = after[np.concatenate(([owner[END]], found[:-1]))[:len(found)], found] - size[found]
            ends = np.cumsum(units.value_lengths().to_numpy())
            sums = np.concatenate(([0], np.cumsum(logs)))[np.concatenate(([0], ends))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("row", "doc_id", "held_out", "known", "log_counts")),
                 units.value_lengths().cast(pa.int64()), pa.array(np.diff(sums))],
                ["row", "doc_id", "held_out", "known", "log_counts", "n_tokens", "class_logs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    whole = coded.select("row", "doc_id", "held_out", "known", "log_counts", "units").mapInArrow(
        run, f"row long, doc_id {kind}, held_out boolean, known long, log_counts double, n_tokens long, class_logs double")
    rare = (coded.select("row", F.explode("rare").alias("word"))
            .join(words.where(~often).select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    end_known, end_log = int(trained > 0), float(np.log10(trained + 1))
    logs = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0)) + end_log
    return whole.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + end_known).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (logs + F.col("class_logs")).alias("score"),
        F.pow(F.lit(10.0), -(logs + F.col("class_logs")) / F.col("n_tokens")).alias("perplexity"))
