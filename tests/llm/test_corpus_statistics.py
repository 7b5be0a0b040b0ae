"""Shards, mixing, the class-based language model and licence notices."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from corpora import prose

from equirank.llm import class_model, license_scan, mixing, shards


def test_smallest_capacity_matches_all_cuts():
    chance = np.random.default_rng(3)
    for _ in range(40):
        sizes = chance.integers(0, 30, chance.integers(1, 9)).tolist()
        count = int(chance.integers(1, 5))
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
                   for n in range(min(count, len(sizes))) for cuts in combinations(range(1, len(sizes)), n))
        assert shards.smallest_capacity(sizes, count) == best
        assert len(shards.cut_runs(sizes, best)) <= count
        starts = shards.even_runs(sizes, count)
        assert len(set(starts)) == min(count, len(sizes))
        assert max(sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], len(sizes)])) == best


def test_no_shard_is_empty_when_there_are_enough_groups(make_docs):
    assert shards.even_runs([1] * 12, 8) == [0, 2, 3, 5, 6, 8, 9, 11]
    for rows in (8, 12, 20):
        found = shards.assign_shards(make_docs([(i, f"text {i * i}") for i in range(rows)]), 8)
        assert {r["shard"] for r in found.collect()} == set(range(8))


def test_shards_are_near_equal_and_keep_equal_texts_together(make_docs, odd_docs, no_docs):
    docs = make_docs([(100 + i, prose(i % 300, 20 + i % 50)) for i in range(600)]).union(odd_docs)
    found = shards.assign_shards(docs, 4).collect()
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == sorted(
        (str(r["doc_id"]), len((r["text"] or "").encode()) + 1, crc32((r["text"] or "").encode())) for r in docs.collect())
    slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        homes[r["text_crc32"]].add(r["shard"])
    assert set(slots) == set(range(4)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(home) == 1 for home in homes.values())
    # One group of equal texts more than an equal share, at most.
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + max(r["size"] for r in found) * 2
    assert shards.assign_shards(no_docs, 4).count() == 0


def test_mixing_meets_its_targets(make_docs, odd_docs, no_docs):
    other = str.maketrans("aeiou", "xyzqk")
    docs = make_docs([(i, prose(i, 60) if i % 5 else prose(i, 60).translate(other)) for i in range(400)])
    labelled = docs.selectExpr("text", "if(doc_id % 5 = 0, 'b', 'a') as domain")
    targets = {"a": 0.5, "b": 0.5}
    rates = mixing.document_rates(docs, labelled, targets).collect()
    totals = [sum(r["rate"] * r["n_tokens"] * r["membership"][d] for r in rates) for d in targets]
    assert totals[0] == pytest.approx(totals[1], rel=1e-3) and min(r["rate"] for r in rates) >= 0
    mixed = mixing.mix_documents(docs, labelled, targets)
    assert mixed.columns == docs.columns
    counts = Counter(r["doc_id"] for r in mixed.collect())
    assert counts == {r["doc_id"]: r["copies"] for r in rates if r["copies"]}
    assert mixing.document_rates(odd_docs, labelled, targets).count() == odd_docs.count()
    assert mixing.mix_documents(no_docs, no_docs.selectExpr("text", "lang as domain"), targets).count() == 0


def test_mixing_reaches_its_targets_where_domains_overlap(spark):
    # Memberships of 60/40 and 40/60 throughout.
    members = spark.range(1000).selectExpr(
        "id as doc_id", "100L as n_tokens", "if(id % 10 < 8, array(0.6D, 0.4D), array(0.4D, 0.6D)) as shares")
    model = mixing.DomainModel(["a", "b"], np.zeros((1, 2)), np.zeros(2))
    mixture = mixing.fit_mixture(members, model, {"a": 0.45, "b": 0.55})
    rates = mixture.rates(np.array([[0.6, 0.4], [0.4, 0.6]]))
    totals = np.array([800 * rates[0], 200 * rates[1]]) @ np.array([[0.6, 0.4], [0.4, 0.6]])
    assert totals / totals.sum() == pytest.approx([0.45, 0.55], abs=1e-3) and mixture.distance < 1e-3
    # No rates reach 90% of a domain that no document belongs to by more than 60%.
    far = mixing.fit_mixture(members, model, {"a": 0.1, "b": 0.9})
    assert far.distance > 0.1 and far.rates(np.array([[0.6, 0.4]]))[0] == pytest.approx(0, abs=1e-6)


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_language_model_counts_and_scores(make_docs, odd_docs, no_docs):
    docs = make_docs([(100 + i, prose(i, 80)) for i in range(300)]).union(odd_docs).where("doc_id is not null")
    rows = docs.select("doc_id", "text").collect()
    held = {r["doc_id"] for r in rows if crc32(str(r["doc_id"]).encode()) % 7 == 2}
    counts = Counter(t for r in rows if r["doc_id"] not in held for t in tokens(r["text"]))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((r["doc_id"], r["doc_id"] in held, len(tokens(r["text"])), sum(t in counts for t in tokens(r["text"])), total,
                   sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens(r["text"]))) for r in rows)
    found = class_model.score_texts(docs).collect()
    got = sorted((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in found)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])
    # Sentences have an order, so classes must beat the plain counts on texts that were held out.
    unseen = [r for r in found if r["held_out"] and r["doc_id"] >= 100]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert class_model.score_texts(no_docs).count() == 0


def test_every_word_that_is_not_rare_has_a_class_of_its_own(make_docs):
    # Made-up words of two kinds in turn, all with one ending and about equally frequent.
    chance = np.random.default_rng(5)
    rows = [(i, " ".join(f"{'ab'[at % 2]}{chance.integers(1500)}xyz" for at in range(600))) for i in range(250)]
    unseen = [r for r in class_model.score_texts(make_docs(rows)).collect() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in unseen) / sum(r["n_tokens"] for r in unseen)
    # Knowing the kind of the next word halves the choice.
    assert gain > 0.8 * math.log10(2)


def test_transitions_are_probabilities():
    pairs = np.random.default_rng(1).integers(0, 5, (40, 40))
    owner = class_model.exchange_classes(pairs, 6)
    assert (10 ** class_model.transition_logs(pairs, owner, 6)).sum(axis=1) == pytest.approx(np.ones(6))


def test_licences_are_found_where_they_stand(make_docs, odd_docs, no_docs):
    notice = " ".join(f"clause{i}" for i in range(60))
    changed = notice.replace("clause30 ", "other ")
    half = " ".join(notice.split()[:30])
    rows = [(i, prose(i, 200)) for i in range(50)] + [
        (100, f"{prose(1, 5000)} {notice.upper()}, {prose(2, 50)}"), (101, changed), (102, half), (103, notice), (103, notice)]
    found = license_scan.find_licenses(make_docs(rows).union(odd_docs), {"made-up": [notice]}).collect()
    assert sorted((r["doc_id"], r["first_word"]) for r in found) == [(100, 5000), (101, 0), (103, 0), (103, 0)]
    assert {r["doc_id"]: r["containment"] for r in found} == pytest.approx({100: 1.0, 101: 51 / 56, 103: 1.0})
    assert license_scan.find_licenses(no_docs).count() == 0


def test_versions_and_kinds_of_a_licence_are_told_apart(make_docs):
    line = "This work is licensed under the GNU {} Public License, version {}.".format
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
              "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
              "any later version.").format
    cases = [("General", "2", {"GPL-2.0"}), ("General", "3", {"GPL-3.0"}), ("Affero General", "3", {"AGPL-3.0"}),
             ("Lesser General", "2.1", {"LGPL-2.1"}), ("Lesser General", "3", {"LGPL-3.0"}), ("General", "9", set()),
             ("General", "3.0", {"GPL-3.0"})]
    texts = [(f"{prose(1, 90)} {form(name, number)} {prose(2, 40)}", want) for name, number, want in cases for form in (line, header)]
    texts.append((f"{line('General', 2)} {line('General', 3)}", {"GPL-2.0", "GPL-3.0"}))
    found = defaultdict(set)
    for r in license_scan.find_licenses(make_docs([(i, text) for i, (text, _) in enumerate(texts)])).collect():
        found[r["doc_id"]].add(r["license"])
    assert [found[i] for i in range(len(texts))] == [want for _, want in texts]


def test_short_notices_and_common_licences_are_found(make_docs):
    cases = {"All rights reserved.": "All rights reserved", "MIT License": "MIT", "SPDX-License-Identifier: EPL-2.0": "EPL-2.0",
             "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0", "ISC License": "ISC", "CC0 1.0 Universal": "CC0-1.0",
             "This is free and unencumbered software released into the public domain.": "Unlicense",
             "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0"}
    docs = make_docs([(i, f"{prose(i, 30)} {notice} {prose(i, 9)}") for i, notice in enumerate(cases)] + [(99, "All rights")])
    found = license_scan.find_licenses(docs).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == list(enumerate(cases.values()))


def test_many_short_notices_in_one_text(make_docs):
    text = "All rights reserved. " * 50000
    found = license_scan.find_licenses(make_docs([(1, text)])).collect()
    assert [(r["license"], r["first_word"]) for r in found] == [("All rights reserved", 0)]


def test_contexts_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(class_model, "PART_UNITS", 8)
    chance = np.random.default_rng(7)
    texts = [([*chance.integers(1, 30, chance.integers(0, 60)).tolist(), 0],) for _ in range(40)]
    owner, found = chance.integers(0, 4, 30), np.zeros((32, 9))
    for row in class_model.count_contexts(spark.createDataFrame(texts, "units array<int>"), owner, 4).collect():
        cells = np.cumsum(class_model.unpack_numbers(row["steps"])).astype(int)
        found[row["part"] * 8:][:8].reshape(-1)[cells] += class_model.unpack_numbers(row["counts"])
    want = np.zeros((32, 9))
    for units, in texts:
        for a, b in zip([0, *units], units):
            if a == b:
                want[a, 8] += 1
            else:
                want[a, owner[b]] += 1
                want[b, 4 + owner[a]] += 1
    assert (found == want).all()
    assert (class_model.unpack_numbers(class_model.pack_numbers(np.array([0, 1, 255, 256, 2**32 - 1]))) == [0, 1, 255, 256, 2**32 - 1]).all()
