"""A quality classifier that learns without labels.

Heuristic labellers vote on every text. Expectation-maximisation finds how
often each labeller is right from how their votes agree, and so how likely each
text is poor. Those posteriors train a linear scorer on hashed word shapes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from equirank.llm.texts import documents, split_words, text_slices
from equirank.runtime import materialize

FEATURES = 1024
TRAINING_ROWS = 8192
# Both fits end when no posterior or guess changes by more than this.
TOLERANCE = 1e-4
REJECT_ABOVE = 0.5
LABELLERS = 8
MIN_WORDS = 10
GOOD, POOR, ABSTAIN = 0, 1, 2

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is that it for was on with as be by at this are or from "
    "der die und das ist nicht ein eine den von zu mit auf im dem des sich "
    "le la les des un une et est que qui dans pour pas sur du en "
    "el los las una de por con del se su lo".encode().split())

# Upper-case letters become A, other letters a, digits 0; every byte beyond ASCII counts as a letter.
_SHAPES = bytes.maketrans(
    bytes([*range(65, 91), *range(97, 123), *range(48, 58), *range(128, 256)]),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128)
_RUNS = re.compile(rb"(\S)\1+")
_PLAIN = re.compile(rb"A?a?[.,;:?!]?")


def word_shapes(text: str) -> Counter:
    """How many words have each shape, such as ``Aa.``; ``=`` counts words that repeat the one before."""
    words = split_words(text)
    shapes = Counter(_RUNS.sub(rb"\1", text.encode().translate(_SHAPES)).split())
    shapes[b"="] = sum(map(bytes.__eq__, words, words[1:]))
    return shapes


def _vote(share: float, poor: float, good: float) -> int:
    """POOR at or beyond ``poor``, GOOD at or beyond ``good`` on the other side, else ABSTAIN."""
    if (share >= poor) if poor > good else (share <= poor):
        return POOR
    return GOOD if ((share <= good) if poor > good else (share >= good)) else ABSTAIN


def votes(text: str, shapes: Counter) -> list[int]:
    """The vote of each labeller on a text; all abstain on a text of under MIN_WORDS words."""
    words = split_words(text)
    n = len(words)
    if n < MIN_WORDS:
        return [ABSTAIN] * LABELLERS
    share = lambda chosen: sum(count for shape, count in shapes.items() if shape != b"=" and chosen(shape)) / n
    return [
        _vote(share(_PLAIN.fullmatch), 0.6, 0.85),
        _vote(sum(map(FUNCTION_WORDS.__contains__, words)) / n, 0.02, 0.08),
        _vote(share(lambda shape: shape[-1:] in b".,"), 0.01, 0.03),
        _vote(shapes[b"="] / n, 0.2, 0.05),
        _vote(sum(map(bytes.__eq__, words, words[2:])) / n, 0.2, 0.05),
        _vote(len(set(zip(words, words[1:]))) / n, 0.4, 0.6),
        _vote(share(lambda shape: b"A" in shape and b"a" not in shape), 0.5, 0.2),
        _vote(share(lambda shape: shape[-1:] not in b"Aa0.,;:?!)\"'"), 0.2, 0.05),
    ]


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, tolerance: float = TOLERANCE) -> np.ndarray:
    """The posterior that a text is poor, for every pattern of votes.

    ``patterns`` has a row of votes for each pattern and ``counts`` the texts
    with it. Given whether a text is poor, labellers are taken to vote
    independently; each has its own vote shares for good and for poor texts. A
    labeller that abstains tells nothing, so the prior share of poor texts stands.
    The start counts a text as poor by its share of poor votes.
    """
    poor, good = (patterns == POOR).sum(axis=1), (patterns == GOOD).sum(axis=1)
    posterior = (2 * poor + 0.1) / (2 * poor + good + 1)
    cast = np.eye(3)[patterns][:, :, :ABSTAIN]
    change = np.inf
    while change > tolerance:
        logs = []
        for weight in (1 - posterior, posterior):
            mass = weight * counts
            shares = np.einsum("p,plv->lv", mass, cast) + 0.5
            shares /= shares.sum(axis=1, keepdims=True)
            logs.append(np.log(mass.sum() + 1) + np.einsum("plv,lv->p", cast, np.log(shares)))
        before, posterior = posterior, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        change = np.abs(posterior - before).max()
    return posterior


def hashed_features(shapes: Counter) -> tuple[list[int], list[float]]:
    """Places and values of a text's features: the share of its words with each shape.

    MIN_WORDS more words count as having no shape, so a few words are weak evidence.
    """
    n = sum(shapes.values()) - shapes[b"="] + MIN_WORDS
    return [crc32(shape) % FEATURES for shape in shapes], [count / n for count in shapes.values()]


def fit_scorer(features: np.ndarray, targets: np.ndarray, tolerance: float = TOLERANCE, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression (the last is the intercept) on soft targets.

    Every step uses the same upper bound of the curvature, so each lowers the loss.
    """
    inputs = np.hstack((features, np.ones((len(features), 1))))
    bound = np.linalg.inv(inputs.T @ inputs / 4 + ridge * np.eye(inputs.shape[1]))
    weights, guess, change = np.zeros(inputs.shape[1]), np.full(len(inputs), 0.5), np.inf
    while change > tolerance:
        weights += bound @ (inputs.T @ (targets - guess) - ridge * weights)
        before, guess = guess, 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        change = np.abs(guess - before).max()
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, the intercept last."""

    weights: np.ndarray

    def score(self, text: str) -> float:
        """The probability that a text is poor."""
        places, values = hashed_features(word_shapes(text))
        total = float(np.dot(self.weights[places], values) + self.weights[-1])
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    def column(self, text: str = "text") -> Column:
        """The score of every row's text as a column."""
        score = self.score
        run = F.pandas_udf(lambda texts: pd.Series([score(t) for t in texts], dtype="float64"), DoubleType())
        return run(F.coalesce(text, F.lit("")))


def train(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the labellers' accuracies on all texts and the scorer on ``training_rows`` of them.

    The driver receives the number of texts with each pattern of votes (3^8
    patterns at most) and the features of the training rows, which are those
    with the smallest hash of their id. Without any text, every score is one half.
    """
    total = docs.count()
    if not total:
        return QualityModel(np.zeros(FEATURES + 1))
    # Hashes are uniform, so about twice the training rows lie up to this bound.
    bound = min(2 * training_rows * 2**64 // total, 2**64 - 1) - 2**63

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            patterns, places, values = [], [], []
            for text, order in zip(batch.column("text").to_pylist(), batch.column("order").to_pylist()):
                shapes = word_shapes(text)
                patterns.append("".join(map(str, votes(text, shapes))))
                place, value = hashed_features(shapes) if order <= bound else (None, None)
                places.append(place)
                values.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("order"), pa.array(patterns), pa.array(places, pa.list_(pa.int32())),
                 pa.array(values, pa.list_(pa.float32()))], ["order", "votes", "places", "values"])

    voted = materialize(
        documents(docs).select(F.xxhash64("doc_id").alias("order"), "text")
        .mapInArrow(run, "order long, votes string, places array<int>, values array<float>"), "votes")
    patterns = voted.groupBy("votes").count().orderBy("votes").collect()
    posterior = dict(zip((row["votes"] for row in patterns), fit_labellers(
        np.array([list(map(int, row["votes"])) for row in patterns]), np.array([row["count"] for row in patterns]))))
    rows = voted.where("places is not null").orderBy("order", "votes").limit(training_rows).collect()
    features = np.zeros((len(rows), FEATURES))
    for at, row in enumerate(rows):
        np.add.at(features[at], row["places"], row["values"])
    return QualityModel(fit_scorer(features, np.array([posterior[row["votes"]] for row in rows])))


def score_quality(docs: DataFrame, reject_above: float = REJECT_ABOVE) -> DataFrame:
    """``doc_id``, ``poor_score`` (0 to 1) and ``kept`` for every row.

    A null text counts as empty. Equal texts have equal scores. A text without
    words is judged by the intercept alone, so by how rare poor texts are.
    """
    score = train(docs).column()
    return docs.select("doc_id", score.alias("poor_score")).withColumn("kept", F.col("poor_score") <= reject_above)


def drop_poor(docs: DataFrame, reject_above: float = REJECT_ABOVE) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with their columns."""
    return docs.where(train(docs).column() <= reject_above)
