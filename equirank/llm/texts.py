"""Whole texts in Arrow batches: bounded slices, words and word hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Lower-casing changes A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 21

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# An odd factor has an inverse modulo 2^64, which makes a hash independent of
# where in the buffer its word starts.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as the empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of ``text`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(block, block[start], "right"))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(text: str, lower: bool = False) -> list[bytes]:
    """The words of one text."""
    data = text.encode()
    return (data.lower() if lower else data).split()


@dataclass
class Words:
    """Words of several texts, found in one buffer.

    ``starts`` and ``ends`` are byte positions in ``data``; ``counts`` has the
    number of words of each text, and text ``i`` lies between ``edges[i]`` and
    ``edges[i + 1]``.
    """

    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return hash_spans(self.data, self.starts, self.ends)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Locate the words of every text with a few passes over the bytes."""
    binary = texts.cast(pa.large_binary())
    sizes = pc.binary_length(binary).to_numpy(zero_copy_only=False).astype(np.int64)
    edges = np.concatenate(([0], np.cumsum(sizes)))
    offset = int(np.frombuffer(binary.buffers()[1], np.int64)[binary.offset])
    values = binary.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offset:offset + edges[-1]] if values else np.zeros(0, np.uint8)
    if lower:
        data = _LOWER[data]
    inside = np.concatenate((~_IS_SPACE[data], [False]))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    # A text ends the word of the text before it.
    first = edges[:-1][sizes > 0]
    begins[first] |= inside[first]
    starts = np.flatnonzero(begins)
    closes = inside[:-1] & (~inside[1:] | begins[1:])
    ends = np.flatnonzero(closes) + 1
    counts = np.diff(np.searchsorted(starts, edges))
    return Words(data, edges, starts, ends, counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``data[start:end]`` for every span, from prefix sums of a polynomial."""
    with np.errstate(over="ignore"):
        powers = np.full(len(data) + 1, _FACTOR, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        inverses = np.full(len(data) + 1, _INVERSE, np.uint64)
        inverses[0] = 1
        np.multiply.accumulate(inverses, out=inverses)
        return mix((sums[ends] - sums[starts]) * inverses[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    with np.errstate(over="ignore"):
        values = values ^ (values >> np.uint64(33))
        values = values * np.uint64(0xFF51AFD7ED558CCD)
        values = values ^ (values >> np.uint64(33))
        values = values * np.uint64(0xC4CEB9FE1A85EC53)
        return values ^ (values >> np.uint64(33))
