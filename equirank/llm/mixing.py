"""Document rates that bring a corpus to target shares of its domains.

A document belongs to every domain in part: a classifier that learns from a
labelled table gives its membership. The rates are the nonnegative solution of
a least-squares problem whose unknowns, one per document, stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from equirank.llm.texts import documents, find_words, text_slices
from equirank.runtime import materialize

PAIRS = 1 << 16
TOLERANCE = 1e-4
# The descent is at rest when a step takes less than this part off the squared distance.
LEAST_GAIN = 1e-6


def byte_pairs(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The pair of bytes at each position; PAIRS where a text ends."""
    pairs = np.full(len(data), PAIRS, np.int32)
    pairs[:-1] = data[:-1].astype(np.int32) << 8 | data[1:]
    ends = edges[1:][np.diff(edges) > 0] - 1
    pairs[ends] = PAIRS
    return pairs


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes over byte pairs: a weight for each pair and domain, and prior weights."""

    domains: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words, and share in every domain, of each text."""
        words = find_words(texts)
        sums = np.zeros((len(words.data) + 1, len(self.domains)))
        np.cumsum(self.weights[byte_pairs(words.data, words.edges)], axis=0, out=sums[1:])
        # Each byte stands in two pairs, so the pairs count half.
        scores = (sums[words.edges[1:]] - sums[words.edges[:-1]]) / 2 + self.prior
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        return words.counts, shares / shares.sum(axis=1, keepdims=True)


def learn_domains(labelled: DataFrame, domains: list[str]) -> DomainModel:
    """Fit the classifier to all rows of ``labelled`` (``text``, ``domain``) with one of ``domains``.

    A domain without labelled text gets uniform weights and the prior of one row.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(domains), PAIRS + 1), np.int64)
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            place = np.repeat(batch.column("place").to_numpy(zero_copy_only=False), np.diff(words.edges))
            keys = place.astype(np.int64) * (PAIRS + 1) + byte_pairs(words.data, words.edges)
            totals += np.bincount(keys, minlength=totals.size).reshape(totals.shape)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals.ravel()[found])], ["key", "n"])

    place = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    rows = (labelled.select(F.coalesce("text", F.lit("")).alias("text"), place.cast("int").alias("place"))
            .where("place >= 0").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros((len(domains), PAIRS + 1))
    for row in rows:
        counts.flat[row["key"]] = row["n"]
    texts = counts[:, PAIRS] + 1
    smooth = counts[:, :PAIRS] + 0.1
    weights = np.vstack((np.log(smooth / smooth.sum(axis=1, keepdims=True)).T, np.zeros(len(domains))))
    return DomainModel(domains, weights, np.log(texts / texts.sum()))


@dataclass(frozen=True)
class Mixture:
    """The steps of the descent, from which the rate of any text follows.

    ``distance`` is the largest difference of a domain's expected share of the
    mix from its target.
    """

    model: DomainModel
    steps: list[np.ndarray] = field(default_factory=list)
    distance: float = 0.0

    def rates(self, shares: np.ndarray) -> np.ndarray:
        """Rates of documents with these memberships: from one, each step is cut off at zero."""
        rates = np.ones(len(shares))
        for step in self.steps:
            rates = np.maximum(rates - shares @ step, 0)
        return rates

    def column(self, text: str = "text") -> Column:
        """The rate of every row's text as a column."""
        def run(texts: pd.Series) -> pd.Series:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
            return pd.Series(np.concatenate([np.zeros(0)] + [
                self.rates(self.model.memberships(part.column("text"))[1]) for part in text_slices([batch])]))

        return F.pandas_udf(run, DoubleType())(F.coalesce(text, F.lit("")))


def _memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, shares = model.memberships(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(list(shares), pa.list_(pa.float64()))],
                ["doc_id", "n_tokens", "shares"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(
        documents(docs).mapInArrow(run, f"doc_id {kind}, n_tokens long, shares array<double>"), "memberships")


def _token_totals(members: DataFrame, mixture: Mixture) -> np.ndarray:
    """Expected tokens of each domain at the mixture's rates."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(mixture.model.domains))
        for batch in batches:
            shares = batch.column("shares").flatten().to_numpy().reshape(-1, len(total))
            total += (mixture.rates(shares) * batch.column("n_tokens").to_numpy()) @ shares
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["place", "tokens"])

    rows = members.select("n_tokens", "shares").mapInArrow(run, "place long, tokens double").groupBy("place").agg(
        F.sum("tokens").alias("tokens")).collect()
    totals = np.zeros(len(mixture.model.domains))
    for row in rows:
        totals[row["place"]] = row["tokens"]
    return totals


def _overlaps(members: DataFrame, domains: int) -> np.ndarray:
    """For each pair of domains, the tokens weighted by both of their memberships."""
    products = [F.sum(F.col("n_tokens") * F.get("shares", F.lit(i)) * F.get("shares", F.lit(j)))
                for i in range(domains) for j in range(i + 1)]
    found = members.agg(*(F.coalesce(product, F.lit(0.0)) for product in products)).first()
    table = np.zeros((domains, domains))
    table[np.tril_indices(domains)] = found
    return table + np.tril(table, -1).T


def fit_mixture(members: DataFrame, model: DomainModel, targets: Mapping[str, float]) -> Mixture:
    """Projected-gradient descent on the distance of the domains' expected tokens from their targets.

    The mix is as large as it must be for no domain to lose tokens, so the
    domain that is furthest above its target keeps its documents and the others
    repeat some. Squared distances are measured against the domains' overlaps.
    A step of one then never overshoots, and domains that share most of their
    documents take few steps, too. The descent ends at the targets, or where it
    comes to rest because no rates lead closer. Only the totals of the domains
    reach the driver. A domain without tokens is left out and its target shared out.
    """
    overlaps = _overlaps(members, len(model.domains))
    own = overlaps.sum(axis=1)
    wanted = np.array([targets[domain] for domain in model.domains]) * (own > 0)
    if not wanted.any():
        return Mixture(model)
    wanted = wanted / wanted.sum()
    aim = wanted * (own[wanted > 0] / wanted[wanted > 0]).max()
    inverse = np.linalg.pinv(overlaps, hermitian=True)
    steps, totals, before = [], own, np.inf
    while True:
        off = totals - aim
        distance, squared = float(np.abs(off).max() / aim.sum()), off @ inverse @ off
        if distance <= TOLERANCE or squared > before * (1 - LEAST_GAIN):
            return Mixture(model, steps, distance)
        steps.append(inverse @ off)
        totals, before = _token_totals(members, Mixture(model, steps)), squared


def copies(rate: str | Column, key: str = "doc_id") -> Column:
    """A whole number of copies whose mean is the rate: the fraction is rounded by the hash of ``key``."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor((F.col(rate) if isinstance(rate, str) else rate) + chance)


def document_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """The rate of every row: ``doc_id``, ``n_tokens``, ``membership``, ``rate`` and ``copies``.

    ``targets`` maps domains to shares of tokens; ``labelled`` has ``text`` and
    ``domain``. Tokens are words between white space. A null text counts as
    empty: its membership is the prior's. Repeated rows get equal rates, and an
    empty table an empty result.
    """
    model = learn_domains(labelled, list(targets))
    members = _memberships(docs, model)
    mixture = fit_mixture(members, model, targets)

    def run(shares: pd.Series) -> pd.Series:
        return pd.Series(mixture.rates(np.stack(shares)) if len(shares) else [], dtype="float64")

    return (members.withColumn("rate", F.pandas_udf(run, DoubleType())("shares"))
            .select("doc_id", "n_tokens",
                    F.map_from_arrays(F.array(*map(F.lit, targets)), "shares").alias("membership"),
                    "rate", copies("rate").alias("copies")))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """``docs`` with each row as often as its number of copies says (see ``document_rates``)."""
    model = learn_domains(labelled, list(targets))
    mixture = fit_mixture(_memberships(docs, model), model, targets)
    counted = docs.select(F.struct("*").alias("row"), copies(mixture.column()).cast("int").alias("copies"))
    return counted.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
