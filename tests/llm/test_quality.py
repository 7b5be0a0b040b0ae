"""Quality rules against plain counting, and the classifier on texts whose quality is known."""

import re
from collections import Counter

import numpy as np
from corpora import prose

from equirank.llm import quality_model, quality_rules

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def plain_counts(text):
    words = [w for w in SPACE.split(text) if w]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {at for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for at in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if SPACE.sub("", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated), failed)


def junk(seed):
    """Made-up text of low quality: symbols and shouted, repeated words."""
    return " ".join(f"BUY{seed % 7} NOW$$ ##{i % 3} <{i % 5}>" for i in range(40))


def test_counts_and_verdicts_match_plain_counting(make_docs, odd_docs, no_docs):
    lines = "\n".join(["the same line again", "another line", "the same line again", " ", " "] * 5)
    docs = make_docs([(100 + i, prose(i, 40 + i)) for i in range(30)] + [(200, lines), (201, junk(1))]).union(odd_docs)
    rows = docs.select("doc_id", "text").collect()
    found = quality_rules.apply_rules(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((str(r["doc_id"]), *(r[n] for n in names)) for r in found) == sorted(
        (str(r["doc_id"]), *plain_counts(r["text"] or "")) for r in rows)
    texts = {r["doc_id"]: r["text"] or "" for r in rows if r["doc_id"] != 5}
    for r in found:
        if r["doc_id"] in texts:
            measured = quality_rules.Measured(texts[r["doc_id"]])
            rejected = any(rule(measured) for rule in quality_rules.RULES.values())
            assert r["kept"] == (not measured.base_failed and not rejected)
    assert quality_rules.apply_rules(no_docs).count() == 0


def test_rules_that_reject_more_for_their_cost_run_first(make_docs, no_docs):
    slow = lambda m: sum(hash(w) for w in m.words * 200) == -1
    rules = {"slow": slow, "rejects": lambda m: True}
    assert quality_rules.order_rules(make_docs([(i, prose(i, 80)) for i in range(20)]), rules) == ["rejects", "slow"]
    assert sorted(quality_rules.order_rules(no_docs, rules)) == ["rejects", "slow"]


def test_rules_take_ids_of_any_type(make_docs):
    docs = make_docs([(1, prose(1, 90))]).selectExpr("concat('id', doc_id) as doc_id", "text")
    assert [(r["doc_id"], r["kept"]) for r in quality_rules.apply_rules(docs).collect()] == [("id1", True)]


def test_classifier_takes_any_number_of_rows(make_docs):
    docs = make_docs([(i, prose(i, 60) if i % 4 else junk(i)) for i in range(32)])
    for rows in (8, 15, 16, 17, 32, 64):
        assert quality_model.train(docs, rows).score(junk(99)) > 0.5


def test_labeller_posteriors_match_a_plain_fit():
    # Made-up votes: three labellers of known accuracy, one of which often abstains.
    chance = np.random.default_rng(6)
    poor = chance.random(4000) < 0.3
    cast = np.stack([np.where(chance.random(4000) < right, poor, ~poor).astype(int) for right in (0.95, 0.9, 0.7)], axis=1)
    cast[chance.random(4000) < 0.5, 2] = quality_model.ABSTAIN
    patterns, place, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    found = quality_model.fit_labellers(patterns, counts)
    # With the true shares known, Bayes' rule gives each pattern's posterior.
    true = np.array([poor[place.ravel() == at].mean() for at in range(len(patterns))])
    assert np.average(np.abs(found - true), weights=counts) < 0.03


def test_classifier_separates_held_out_texts(make_docs, odd_docs, no_docs):
    train = make_docs([(i, prose(i, 120) if i % 4 else junk(i)) for i in range(200)])
    model = quality_model.train(train)
    assert all(model.score(prose(1000 + i, 100)) < 0.5 < model.score(junk(1000 + i)) for i in range(50))
    scores = quality_model.score_quality(train.union(odd_docs)).collect()
    assert len(scores) == 200 + odd_docs.count() and all(0 <= r["poor_score"] <= 1 for r in scores)
    kept = quality_model.drop_poor(train)
    assert kept.columns == train.columns and sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(200) if i % 4]
    assert quality_model.drop_poor(no_docs).count() == 0
