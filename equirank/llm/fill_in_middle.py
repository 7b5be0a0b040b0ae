"""Fill-in-the-middle training texts, cut at line boundaries.

A text is cut into prefix, middle and suffix after two of its lines, and the
parts are written out of order behind markers, so that a model learns to fill
a gap. Where line ``k`` of a text ends is looked up in a learned rank index: a
few straight segments that stay within a fixed error of all boundaries, and a
small residual for each boundary that makes the prediction exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equirank.llm.texts import documents, text_slices

MAX_ERROR = 1 << 14
FIRST_WINDOW = 256
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")


class RankIndex:
    """Positions in ascending order, kept as line segments and 16-bit residuals.

    Each segment starts at a position and predicts those after it within
    ``max_error``; ``index[ranks]`` gives the exact positions.
    """

    def __init__(self, positions: np.ndarray, max_error: int = MAX_ERROR):
        if not 0 < max_error < 1 << 15:
            raise ValueError("residuals of 16 bits need an error from 1 to 32767")
        firsts, slopes, start = [], [], 0
        while start < len(positions):
            stop, slope = _longest_segment(positions, start, max_error)
            firsts.append(start)
            slopes.append(slope)
            start = stop
        self.firsts = np.array(firsts, np.int64)
        self.slopes = np.array(slopes, np.float64)
        self.origins = positions[self.firsts] if firsts else np.zeros(0, np.int64)
        ranks = np.arange(len(positions))
        self.residuals = (positions - self._predict(ranks)).astype(np.int16)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, "right") - 1
        return self.origins[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.residuals[ranks]


def _longest_segment(positions: np.ndarray, start: int, max_error: int) -> tuple[int, float]:
    """Where the longest segment from ``start`` ends, and its slope.

    Each position allows a range of slopes; the segment ends before the first
    position that leaves none. Half a unit of the error is left for rounding.
    """
    low, high, at, window = 0.0, np.inf, start + 1, FIRST_WINDOW
    while at < len(positions):
        rise = positions[at:at + window] - positions[start]
        run = np.arange(at, at + len(rise)) - start
        lows = np.maximum.accumulate(np.maximum((rise - max_error + 0.5) / run, low))
        highs = np.minimum.accumulate(np.minimum((rise + max_error - 0.5) / run, high))
        fits = int(np.searchsorted(lows > highs, True))
        if fits:
            low, high = lows[fits - 1], highs[fits - 1]
        at += fits
        if fits < len(rise):
            break
        window *= 2
    return at, low if high == np.inf else (low + high) / 2


def line_ends(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All boundaries of the lines of several texts in one buffer, and where each text's boundaries begin.

    Text ``i`` lies between ``edges[i]`` and ``edges[i + 1]``. A line ends after
    its line feed or with the text. A text of ``n`` lines has ``n + 1`` boundaries.
    """
    feeds = np.flatnonzero(data == 10) + 1
    sizes = np.diff(edges)
    # The end of a text that closes with a line feed is among the feeds already.
    closed = np.zeros(len(sizes), bool)
    closed[sizes > 0] = data[edges[1:][sizes > 0] - 1] == 10
    loose = np.flatnonzero((sizes > 0) & ~closed)
    owners = np.searchsorted(edges, feeds - 1, "right") - 1
    owner = np.concatenate((np.arange(len(sizes)), owners, loose))
    ends = np.concatenate((edges[:-1], feeds, edges[1:][loose]))
    order = np.lexsort((ends, owner))
    return ends[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))


def draws(doc_id: object, seed: int) -> tuple[int, int, int, int]:
    """Four 32-bit numbers that depend on the seed and the document's id alone (a null id as no digits)."""
    found = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(found[at:at + 4], "big") for at in (0, 4, 8, 12))


def fill_in_middle(docs: DataFrame, seed: int, percent: int = 100, suffix_first_percent: int = 50,
                   max_error: int = MAX_ERROR) -> DataFrame:
    """Every text with its middle moved to the end.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``. Both cuts and the form depend on ``seed`` and ``doc_id`` alone.
    ``percent`` of the texts are rearranged; of these, ``suffix_first_percent``
    have form ``spm`` (suffix, prefix, middle) and the others ``psm``. The rest
    are ``plain``, as are empty and null texts and those that contain a marker;
    their ``output`` is the text and their parts are null. Repeated rows give
    equal rows, and an empty table gives an empty result.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, texts = batch.column("doc_id").to_pylist(), [text.encode() for text in batch.column("text").to_pylist()]
            edges = np.cumsum([0, *map(len, texts)], dtype=np.int64)
            ends, firsts = line_ends(np.frombuffer(b"".join(texts), np.uint8), edges)
            lines = np.diff(firsts) - 1
            drawn = np.array([draws(doc_id, seed) for doc_id in ids], np.int64)
            picks = np.sort(drawn[:, :2] % (lines + 1)[:, None], axis=1)
            cuts = RankIndex(ends, max_error)[firsts[:-1, None] + picks] - edges[:-1, None]
            found = [_rearrange(text, *cut, third % 100 < percent, fourth % 100 < suffix_first_percent)
                     for text, cut, (third, fourth) in zip(texts, cuts.tolist(), drawn[:, 2:].tolist())]
            form, prefix, middle, output = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lines), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return documents(docs).mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def _rearrange(text: bytes, first: int, second: int, chosen: bool, suffix_first: bool) -> tuple[str, int | None, int | None, bytes]:
    if not text or not chosen or any(marker.encode() in text for marker in MARKERS):
        return "plain", None, None, text
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    parts = [(PREFIX, prefix), (SUFFIX, suffix)]
    output = b"".join(marker.encode() + part for marker, part in [*(parts[::-1] if suffix_first else parts), (MIDDLE, middle)])
    return "spm" if suffix_first else "psm", len(prefix.decode()), len(middle.decode()), output


def restored_text() -> Column:
    """The original text, from ``output`` and ``form``."""
    part = F.split("output", "|".join(MARKERS), -1)
    return (F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col("form") == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(F.col("output")))
