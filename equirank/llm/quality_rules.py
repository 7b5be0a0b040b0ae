"""Rule-based quality filter: counts of every text, then a short-circuit cascade of rules."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from equirank.llm.texts import WHITE_SPACE, documents, split_words, text_slices

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
SAMPLE_ROWS = 500


@dataclass
class Measured:
    """A text with its words and counts."""

    text: str
    words: list[bytes] = field(init=False)
    word_chars: int = field(init=False)
    n_symbols: int = field(init=False)
    n_dup_lines: int = field(init=False)
    n_repeat_words: int = field(init=False)

    def __post_init__(self):
        self.words = split_words(self.text)
        self.word_chars = len(self.text) - sum(map(self.text.count, WHITE_SPACE.decode()))
        self.n_symbols = sum(map(self.text.count, SYMBOLS))
        lines = [line for line in self.text.split("\n") if line.strip(WHITE_SPACE.decode())]
        self.n_dup_lines = len(lines) - len(set(lines))
        self.n_repeat_words = count_repeated(self.words)

    @property
    def base_failed(self) -> bool:
        return (len(self.words) < MIN_WORDS
                or 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * len(self.words))


def count_repeated(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """How many words stand in a window of ``size`` words that the text has twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    found, covered = Counter(windows), bytearray(len(words))
    for at, window in enumerate(windows):
        if found[window] > 1:
            covered[at:at + size] = b"\1" * size
    return sum(covered)


def _many_symbols(m: Measured) -> bool:
    return 10 * m.n_symbols > len(m.words)


def _long_words(m: Measured) -> bool:
    return m.word_chars > 25 * len(m.words)


def _repeated_lines(m: Measured) -> bool:
    return 2 * m.n_dup_lines > m.text.count("\n") + 1


def _shouting(m: Measured) -> bool:
    return 2 * sum(map(bytes.isupper, m.words)) > len(m.words)


def _stuttering(m: Measured) -> bool:
    return 5 * sum(map(bytes.__eq__, m.words, m.words[1:])) > len(m.words)


def _few_letters(m: Measured) -> bool:
    return 10 * sum(map(str.isalpha, m.text)) < 6 * m.word_chars


# Each rule says whether it rejects a text.
RULES: dict[str, Callable[[Measured], bool]] = {
    "many_symbols": _many_symbols,
    "long_words": _long_words,
    "repeated_lines": _repeated_lines,
    "shouting": _shouting,
    "stuttering": _stuttering,
    "few_letters": _few_letters,
}


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Measured], bool]] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by rejected texts per second of running them, best first.

    The rules are timed where the texts are, on up to ``sample_rows`` rows of the
    first partition that has any. One that rejects no text counts half a
    rejection, so cheap ones go first.
    """
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected, left = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0), sample_rows
        for batch in text_slices(batches):
            # The rest is read but not measured, since a task takes in all of its rows.
            measured = [Measured(text) for text in batch.column("text").slice(0, left).to_pylist()]
            left -= len(measured)
            for name, rejects in rules.items():
                began = time.perf_counter()
                rejected[name] += sum(map(rejects, measured))
                spent[name] += time.perf_counter() - began
        if left < sample_rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rules)), pa.array([max(rejected[name], 0.5) / max(spent[name], 1e-9) for name in rules])],
                ["name", "gain"])

    # Taking a few rows runs the first partition alone, and others only if it is empty.
    found = documents(docs).select("text").mapInArrow(measure, "name string, gain double").take(len(rules))
    gain = {row["name"]: row["gain"] for row in found}
    return sorted(rules, key=lambda name: gain.get(name, 0.0), reverse=True)


def apply_rules(docs: DataFrame, rules: dict[str, Callable[[Measured], bool]] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts of every whole text and the verdict of the rule cascade.

    Returns, per row, ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``rejected_by``: the first rule of the cascade that rejects a text which
    passed the base checks. Rules run in order of rejections per cost, measured
    on up to ``sample_rows`` rows; a text that one rule rejects skips the rest.
    The order decides how long the cascade takes and which of several rules is
    named, never what is kept. A null text counts as empty and fails. Repeated
    rows get equal verdicts, and an empty table gives an empty result.
    """
    texts = documents(docs)
    order = order_rules(docs.select("doc_id", "text"), rules, sample_rows)

    def judge(doc_id, text: str) -> dict:
        m = Measured(text)
        rule = None if m.base_failed else next((name for name in order if rules[name](m)), None)
        return {"doc_id": doc_id, "n_words": len(m.words), "word_chars": m.word_chars, "n_symbols": m.n_symbols,
                "n_dup_lines": m.n_dup_lines, "n_repeat_words": m.n_repeat_words, "base_failed": m.base_failed,
                "kept": not m.base_failed and rule is None, "rejected_by": rule}

    counts = pa.schema([
        ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
        ("kept", pa.bool_()), ("rejected_by", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            schema = counts.insert(0, batch.schema.field("doc_id"))
            yield pa.RecordBatch.from_pylist(
                list(map(judge, batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())), schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        run, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, kept boolean, rejected_by string")
