"""Near copies by common word shingles, against a comparison of all sets."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpora import prose

from equirank.llm import minhash
from equirank.llm.tables import may_be_among


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:])) or set(words)


def plain_groups(sets):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                parent[root(i)] = root(j)
    return [root(i) for i in range(len(sets))]


def edited(chance, text, share):
    return " ".join(f"w{chance.randrange(10**6)}" if chance.random() < share else word for word in text.split())


@pytest.fixture(scope="module")
def near_texts():
    chance = random.Random(3)
    rows = [(1000 - i, edited(chance, prose(i % 9, 60 + 30 * (i % 9)), chance.choice((0, 0.01, 0.05, 0.12)))) for i in range(220)]
    # Short texts at and beside the threshold: 8 of 10, and 7 of 10 shingles in common.
    return rows + [(2000, "a b c d e f g h i j"), (2001, "a b c d e f g h i"), (2002, "b c d e f g h i j k"), (2003, "A  b"), (2004, "a\tB"), (2005, "ab")]


@pytest.mark.parametrize("limits", [{}, {"TILE_SHINGLES": 3000, "COMMON_SETS": 2}, {"CROWD": 5}])
def test_groups_match_comparison_of_all_sets(make_docs, odd_docs, near_texts, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(minhash, name, value)
    docs = make_docs(near_texts).union(odd_docs)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    sets = [plain_set(text) for _, text in rows]
    roots, first = plain_groups(sets), defaultdict(list)
    for (doc_id, _), root in zip(rows, roots):
        first[root].append((doc_id is None, doc_id or 0, doc_id))
    want = sorted((str(doc_id), len(found), str(min(first[root])[2]), doc_id == min(first[root])[2])
                  for (doc_id, _), found, root in zip(rows, sets, roots))
    got = [(str(r["doc_id"]), r["n_shingles"], str(r["component_id"]), r["kept"]) for r in minhash.near_copies(docs).collect()]
    assert sorted(got) == want
    kept = minhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert len([r for r in kept.collect() if plain_set(r["text"])]) == len({root for root, found in zip(roots, sets) if found})


def test_estimates_follow_the_true_similarity():
    chance = random.Random(8)
    for share in (0.0, 0.05, 0.2, 0.6):
        one = prose(1, 600) + edited(chance, prose(2, 600), 1)
        other = edited(chance, one, share)
        shingles, edges = minhash.shingle_sets(pa.array([one, other]))
        _, packed = minhash.signatures(shingles, edges[:-1])
        words = packed.view(np.uint64)
        agree = 1 - minhash.differences(words[:1], words[1:])[0] / minhash.MINIMA
        estimate = (agree - 2.0 ** -minhash.BITS) / (1 - 2.0 ** -minhash.BITS)
        a, b = plain_set(one), plain_set(other)
        assert estimate == pytest.approx(len(a & b) / len(a | b), abs=0.17)


def test_empty_table(no_docs):
    assert minhash.near_copies(no_docs).count() == 0
    assert minhash.drop_near_copies(no_docs).count() == 0


def test_filter_rules_out_rows_but_no_wanted_one(spark):
    rows = spark.range(20000).selectExpr("if(id = 7, null, id) as doc_id", "id % 3 as text_key", "'x' as text")
    wanted = rows.where("doc_id is null or doc_id % 100 = 5")
    found = {r["doc_id"] for r in may_be_among(rows, wanted, ["doc_id", "text_key"]).collect()}
    assert found >= {None, *range(5, 20000, 100)} and len(found) < 300
    assert may_be_among(rows, wanted.where("false"), ["doc_id", "text_key"]).count() == 0
