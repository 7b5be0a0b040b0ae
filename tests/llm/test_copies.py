"""Exact and near copies against plain comparisons of all texts."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import xxhash
from corpora import ODD_TEXTS, prose

from equirank.llm import exact_copies, simhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def rows_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_exact_copies_match_plain_grouping(make_docs, odd_docs):
    spaced = [(100 + i, "a b" + " " * (i % 7)) for i in range(60)] + [(200 + i, prose(i % 9, 30)) for i in range(40)]
    docs = make_docs(spaced).union(odd_docs)
    groups = defaultdict(list)
    for doc_id, text in rows_of(docs):
        groups[SPACE.sub("", text)].append((-len(text), doc_id is not None, doc_id or 0, doc_id))
    want = sorted((str(doc_id), str(min(group)[3]), len(group), sha256(text.encode()).hexdigest())
                  for text, group in groups.items() for *_, doc_id in group)
    for counters in (2, 4096):
        found = exact_copies.find_copies(docs, counters).collect()
        assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in found) == want
        assert sum(r["kept"] for r in found) == len(groups)


def test_one_row_of_each_text_stays(odd_docs, make_docs):
    kept = exact_copies.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [SPACE.sub("", text) for _, text in rows_of(kept)]
    assert sorted(texts) == sorted({SPACE.sub("", text or "") for text in [*ODD_TEXTS, "no id", "another text with id five"]})
    # An id that two texts share: the copy of row 1 goes, the other text stays.
    assert sorted(rows_of(exact_copies.drop_copies(make_docs([(1, "a"), (5, "a"), (5, "b")])))) == [(1, "a"), (5, "b")]


def test_empty_table(no_docs):
    assert exact_copies.drop_copies(no_docs).count() == 0
    assert simhash.drop_near_copies(no_docs).count() == 0


def plain_fingerprint(text):
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(prints):
        for j in range(i):
            if (one ^ prints[j]).bit_count() <= simhash.MAX_BITS:
                parent[root(i)] = root(j)
    return [root(i) for i in range(len(prints))]


def test_near_copies_match_plain_comparison(make_docs, odd_docs):
    near = []
    for i in range(60):
        words = prose(i % 12, 400).split()
        words[i * 5 % 400] = f"changed{i}"
        near.append((1000 - i, " ".join(words)))
    docs = make_docs(near).union(odd_docs)
    rows = [row for row in rows_of(docs) if row[0] is not None]
    prints = [plain_fingerprint(text) for _, text in rows]
    roots = plain_components(prints)
    first = defaultdict(lambda: 10**9)
    for (doc_id, _), root in zip(rows, roots):
        first[root] = min(first[root], doc_id)
    want = sorted((doc_id, f"{p:016x}", first[root]) for (doc_id, _), p, root in zip(rows, prints, roots))
    named = docs.where("doc_id is not null")
    assert sorted(map(tuple, simhash.near_copies(named).collect())) == want
    kept = simhash.drop_near_copies(named)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(first.values())


def test_links_join_every_pair_within_three_bits(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    chance, prints = random.Random(1), []
    for _ in range(40):
        value = chance.getrandbits(64)
        for _ in range(chance.choice((1, 2, 30))):
            prints.append(value)
            for bit in chance.sample(range(64), chance.randint(1, 4)):
                value ^= 1 << bit
    prints = sorted(set(prints))
    table = spark.createDataFrame([(int(p),) for p in np.array(prints, np.uint64).view(np.int64)], "fingerprint long")
    links = {(r["node"] % 2**64, r["other"] % 2**64) for r in simhash.near_links(table).collect()}
    assert all((a ^ b).bit_count() <= 64 for a, b in links)
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        parent[root(a)] = root(b)
    roots = plain_components(prints)
    assert len({root(p) for p in prints}) == len(set(roots))
    assert len({(root(p), r) for p, r in zip(prints, roots)}) == len(set(roots))
