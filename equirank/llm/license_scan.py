"""Licence notices inside texts, found by MinHash and verified by their shingles."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from equirank.llm.license_templates import LICENSE_NOTICES
from equirank.llm.texts import Words, documents, find_words, hash_spans, mix, text_slices

SHINGLE_WORDS = 5
BLOCK_WORDS = 64
MIN_CONTAINMENT = 0.8
# A notice with 0.8 of its shingles in a window has a Jaccard similarity of 0.3 at
# least with the best window; 24 bands of one row then miss it once in 5,000 times.
BANDS = 24

_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?\"'()[]")] = True
_NONE = np.uint64(2**64 - 1)


def bare_hashes(words: Words) -> np.ndarray:
    """A hash of each word without the punctuation around it."""
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(3):
        ends -= _PUNCTUATION[words.data[ends - 1]] & (ends - starts > 1)
        starts += _PUNCTUATION[words.data[starts]] & (ends - starts > 1)
    return hash_spans(words.data, starts, ends)


def shingle_hashes(single: np.ndarray, text: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of the ``size`` words from each word on, from the words' hashes and texts.

    Where a text has no such number of words left, the hash is the largest number.
    """
    found = np.full(len(single), _NONE)
    full = max(len(single) - size + 1, 0)
    with np.errstate(over="ignore"):
        total = sum(single[i:i + full] * np.uint64(2 * i + 3) for i in range(size))
    inside = text[:full] == text[size - 1:][:full]
    found[:full][inside] = mix(total)[inside] if full else 0
    return found


@dataclass(frozen=True)
class Template:
    """A notice: its licence, the hashes of its shingles, its numbers and the words of a shingle."""

    license: str
    shingles: np.ndarray
    numbers: frozenset[bytes]
    size: int

    @property
    def window(self) -> int:
        """The least power of two that is no less than its number of shingles."""
        return 1 << (len(self.shingles) - 1).bit_length()


def version_numbers(text: bytes) -> frozenset[bytes]:
    """The numbers that are words or stand after a hyphen or v, 3.0 being 3."""
    return frozenset(re.sub(rb"(\.0)+$", b"", number) for number in re.findall(rb"(?<![\w.])v?(\d+(?:\.\d+)*)(?!\w)", text))


def read_templates(notices: Mapping[str, Sequence[str]]) -> list[Template]:
    """Templates of the notices; one of under five words is a single shingle."""
    templates = []
    for name, texts in notices.items():
        for text in texts:
            words = find_words(pa.array([text]), lower=True)
            size = min(len(words.starts), SHINGLE_WORDS)
            if not size:
                raise ValueError(f"a notice of {name} has no words")
            found = shingle_hashes(bare_hashes(words), words.text_of_word(), size)
            shingles = np.unique(found[found != _NONE])
            templates.append(Template(name, shingles, version_numbers(text.encode()), size))
    return templates


def candidates(shingles: np.ndarray, templates: list[Template]) -> set[tuple[int, int, int]]:
    """``(template, start, stop)`` of the windows that share a MinHash band with a template.

    Windows are as long as the template's and start every quarter of their length.
    """
    found = set()
    for window in {template.window for template in templates}:
        group = [at for at, template in enumerate(templates) if template.window == window]
        step = max(window // 4, 1)
        for seed in _SEEDS[:BANDS if window > 1 else 1]:
            with np.errstate(over="ignore"):
                values = np.where(shingles == _NONE, _NONE, shingles * seed)
                wanted = np.array([(templates[at].shingles * seed).min() for at in group])
            lowest = np.minimum.reduceat(values, np.arange(0, len(values), step))
            if window > 1:
                padded = np.concatenate((lowest, np.full(window // step - 1, _NONE)))
                lowest = np.lib.stride_tricks.sliding_window_view(padded, window // step).min(axis=1)
            order = np.argsort(wanted)
            place = np.minimum(np.searchsorted(wanted[order], lowest), len(group) - 1)
            for at in np.flatnonzero(wanted[order][place] == lowest):
                for which in np.flatnonzero(wanted == lowest[at]):
                    found.add((group[which], int(at) * step, int(at) * step + window))
    return found


def shortest_run(values: np.ndarray, places: np.ndarray) -> tuple[int, int]:
    """The first and last place of the shortest run that has every value; the first such run."""
    kinds, seen, best = len(np.unique(values)), {}, None
    for value, place in zip(values.tolist(), places.tolist()):
        # The latest place of each value, the oldest first.
        seen.pop(value, None)
        seen[value] = place
        begin = next(iter(seen.values()))
        if len(seen) == kinds and (best is None or place - begin < best[1] - best[0]):
            best = begin, place
    return best


@dataclass(frozen=True)
class Match:
    """A notice in a text: how many of its shingles, which share, and its first and last word."""

    found: int
    share: float
    license: str
    first: int
    last: int


def best_matches(matches: Iterable[Match]) -> list[Match]:
    """The matches that share no word with a better one of another licence."""
    kept, near = [], defaultdict(list)
    for match in sorted(matches, key=lambda m: (-m.found, -m.share, m.last - m.first, m.first, m.license)):
        # Only matches that reach into the same blocks of words can overlap.
        blocks = range(match.first // BLOCK_WORDS, match.last // BLOCK_WORDS + 1)
        if all(match.license == other.license or match.last < other.first or other.last < match.first
               for block in blocks for other in near[block]):
            kept.append(match)
            for block in blocks:
                near[block].append(match)
    return kept


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES) -> DataFrame:
    """Licences whose notices stand in the texts: ``doc_id``, ``license``, ``containment``, ``first_word``.

    Each row of ``docs`` gives a row for every licence of which some passage
    holds at least 0.8 of a notice's five-word shingles and all of its numbers,
    which tell versions apart: the share in the best passage, and the number of
    the word where its first shingle starts. Where notices of several licences
    match the same words, the one with most shingles there counts. A notice of
    under five words must stand there whole. Case and
    punctuation around words do not count. Null and empty texts have no
    licence; repeated rows are reported as often as they come.
    """
    every = read_templates(notices)
    templates = [template for template in every if template.size == SHINGLE_WORDS]
    short = defaultdict(dict)
    for template in every:
        if template.size < SHINGLE_WORDS:
            short[template.size].setdefault(int(template.shingles[0]), template.license)

    def scan(words: Words) -> dict[tuple[int, str], tuple[float, int]]:
        single, owner, matches, best = bare_hashes(words), words.text_of_word(), defaultdict(set), {}
        if not len(single):
            return best
        shingles = shingle_hashes(single, owner)
        for size, names in short.items():
            values, wanted = shingle_hashes(single, owner, size), np.sort(np.array(list(names), np.uint64))
            place = np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)
            for at in np.flatnonzero(wanted[place] == values).tolist():
                matches[int(owner[at])].add(Match(1, 1.0, names[int(values[at])], at, at + size - 1))
        first = np.concatenate(([0], np.cumsum(words.counts)))
        for which, start, stop in candidates(shingles, templates):
            template = templates[which]
            # The passage may begin before the window and end after it.
            low, high = max(start - template.window // 2, 0), min(stop + template.window // 2, len(shingles))
            for text in range(np.searchsorted(first, low, "right") - 1, np.searchsorted(first, high)):
                begin = max(low, first[text])
                passage = shingles[begin:min(high, first[text + 1])]
                places = np.flatnonzero(np.isin(passage, template.shingles))
                found = len(np.unique(passage[places]))
                if found < MIN_CONTAINMENT * len(template.shingles):
                    continue
                head, tail = (int(begin + place) for place in shortest_run(passage[places], places))
                tail += SHINGLE_WORDS - 1
                # A number written in another way breaks the shingle that it ends.
                after = min(tail + 1, int(first[text + 1]) - 1)
                if template.numbers <= version_numbers(words.data[words.starts[head]:words.ends[after]].tobytes()):
                    matches[text].add(Match(found, found / len(template.shingles), template.license, head, tail))
        for text, group in matches.items():
            for match in best_matches(group):
                new = (match.share, int(first[text]) - match.first)
                best[text, match.license] = max(best.get((text, match.license), new), new)
        return best

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = scan(find_words(batch.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([text for text, _ in found], pa.int64())),
                 pa.array([name for _, name in found], pa.string()),
                 pa.array([share for share, _ in found.values()], pa.float64()),
                 pa.array([-place for _, place in found.values()], pa.int64())],
                ["doc_id", "license", "containment", "first_word"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return documents(docs).mapInArrow(run, f"doc_id {kind}, license string, containment double, first_word long")
