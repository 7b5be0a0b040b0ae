"""Texts with their middle moved to the end, against a plain rearrangement."""

import re
from hashlib import sha256

import numpy as np
import pytest
from corpora import prose

from equirank.llm import fill_in_middle
from equirank.llm.fill_in_middle import RankIndex


@pytest.mark.parametrize("max_error", [1, 40, 20000])
def test_index_returns_every_position(max_error):
    chance = np.random.default_rng(2)
    for steps in (chance.integers(0, 90, 5000), np.zeros(700, int), chance.integers(0, 10**7, 300), [5], []):
        positions = np.cumsum(steps, dtype=np.int64)
        index = RankIndex(positions, max_error)
        assert (index[np.arange(len(positions))] == positions).all()
        assert not len(positions) or np.abs(index.residuals).max() <= max_error
    even = RankIndex(np.arange(0, 10**6, 60), max_error)
    assert len(even.firsts) == 1


def plain(doc_id, text, percent, suffix_first):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h4 % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (60, 0)])
def test_texts_match_a_plain_rearrangement(make_docs, odd_docs, percent, suffix_first):
    lined = [(100 + i, prose(i, 10 + i * 7).replace(". ", ".\n")) for i in range(60)]
    odd = [(1, "\n"), (2, "\n\n\na"), (3, "a\n<M>\nb\nc"), (4, "<\nP>\nx\n<\nS>"), (5, "é\n\U0001f600\U0001f600\r\nz\n"),
           (6, "line of a long text\n" * 200000), (6, None)]
    docs = make_docs([*lined, *odd]).union(odd_docs)
    found = fill_in_middle.fill_in_middle(docs, 7, percent, suffix_first)
    rows = found.withColumn("restored", fill_in_middle.restored_text()).collect()
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    want = [(str(doc_id), *map(str, plain(doc_id, text, percent, suffix_first)), text) for doc_id, text in texts]
    assert sorted(tuple(map(str, r)) for r in rows) == sorted(want)


def test_empty_table(no_docs):
    assert fill_in_middle.fill_in_middle(no_docs, 7).count() == 0
