"""Toxicity scores learned by weak supervision.

Many weak voters look at a document: lexicon voters (a word occurs) and
pattern voters (a word starts in a given way, which covers inflected and
compound forms). Their word lists come from labelled rows. A generative
label model treats the true class as hidden, estimates by expectation
maximisation how often every voter, and the given label itself, speaks up in
either class, and discounts voters that say the same thing. Its posterior
labels, which are cleaner than the given ones, train a linear classifier
that scores every document.

Training reads a bounded sample of labelled rows (``max_rows``); scoring
reads the whole text of every document. Labels only ever serve as targets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.llm.common import read, stored

WORD = re.compile(r"[^\W\d_]+")
PREFIX = 5  # letters of a word's beginning that a pattern voter sees


def terms(text: str) -> dict[str, int]:
    """Counts of the words of a text and of their beginnings (marked by ``*``)."""
    found: dict[str, int] = {}
    for word in WORD.findall(text.lower()):
        found[word] = found.get(word, 0) + 1
    for word, n in list(found.items()):
        if len(word) >= PREFIX:
            start = word[:PREFIX] + "*"
            found[start] = found.get(start, 0) + n
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms, of the rate of toxic terms and of the intercept."""

    weights: dict[str, float]
    rate_weight: float
    bias: float
    voters: frozenset[str]

    def score(self, text: str | None) -> float:
        z = self.bias
        if text:
            found = terms(text)
            z += sum(self.weights[t] for t in found.keys() & self.weights.keys())
            z += self.rate_weight * voter_rate(found, self.voters)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def voter_rate(found: dict[str, int], voters) -> float:
    """How densely toxic terms stand in a text, on a log scale."""
    hits = sum(found[t] for t in found.keys() & voters)
    return float(np.log1p(1000 * hits / (20 + sum(n for t, n in found.items() if t[-1] != "*"))))


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of class 1 for every row.

    ``votes`` is a 0/1 matrix (rows, voters) and ``given`` the noisy 0/1 label,
    which takes part as one more voter. Correlated voters share their weight:
    each is divided by one plus its summed positive correlation with the
    others inside the classes.
    """
    post = np.where(given == 1, 0.9, 0.05)
    votes = votes.astype(np.float32)
    share = np.ones(votes.shape[1])
    for step in range(rounds):
        rates = []
        for weight in (post, 1 - post):
            rates.append((weight @ votes + 0.5) / (weight.sum() + 5))
        if step == 5:  # accuracies have settled: estimate what voters have in common beyond the class
            left = votes - (post[:, None] * rates[0] + (1 - post)[:, None] * rates[1]).astype(np.float32)
            scale = left.std(axis=0) + 1e-6
            corr = (left / scale).T @ (left / scale) / len(left)
            np.fill_diagonal(corr, 0)
            share = 1 / (1 + np.where(corr > 0.05, corr, 0).sum(axis=1))
        told = [(post @ given + 1) / (post.sum() + 2), ((1 - post) @ given + 1) / ((1 - post).sum() + 2)]
        prior = np.clip(post.mean(), 1e-3, 1 - 1e-3)
        z = np.log(prior / (1 - prior)) + votes @ (share * np.log(rates[0] / rates[1]))
        z += (1 - votes) @ (share * np.log((1 - rates[0]) / (1 - rates[1])))
        z += np.where(given == 1, np.log(told[0] / told[1]), np.log((1 - told[0]) / (1 - told[1])))
        post = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    return post


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Logistic regression on soft targets by accelerated gradient descent; the last column of ``x`` is the intercept."""
    w, previous = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    rate = 4 / max(float((x * x).sum(axis=1).max()), 1.0)
    rate = max(rate, 4 / (float(np.linalg.norm(x[:2000], 2)) ** 2 / min(len(x), 2000) * 1.5 + 1e-6) * 0.5)
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - previous)
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        previous, w = w, ahead - rate * (x.T @ (p - target).astype(np.float32) / len(x) + penalty * np.r_[ahead[:-1], 0].astype(np.float32))
    return w


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, n_terms: int = 600, min_docs: int = 8) -> ToxicityModel:
    """Fit a model on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most ``max_rows`` labelled rows are used, chosen by a hash of the id.
    Rows without text or label are left out. Without both classes, every
    document gets the share of toxic labels as its score.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches):
        for batch in batches:
            rows = [(list(f), list(f.values()), toxic) for text, toxic in zip(batch.text, batch.toxic) for f in [terms(text)]]
            yield pd.DataFrame(rows, columns=["terms", "counts", "toxic"])

    seen = stored(sample.mapInPandas(count, "terms array<string>, counts array<int>, toxic int"), "toxicity-sample")
    size = seen.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not 0 < size.toxic < size.n:
        share = (size.toxic + 0.5) / (size.n + 1)
        return ToxicityModel({}, 0.0, float(np.log(share / (1 - share))), frozenset())
    bad, good = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    odds = F.log((bad + 0.5) / (size.toxic + 1)) - F.log((good + 0.5) / (size.n - size.toxic + 1))
    by_term = seen.select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(F.count("*").alias("n"), bad.alias("bad"), odds.alias("odds"))
    # A term's evidence is its log odds times the root of its toxic documents: strong and well supported.
    ranked = by_term.where((F.col("n") >= min_docs) & (F.col("odds") > 1)).orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "term").limit(n_terms).collect()
    voters = [r.term for r in ranked]
    if not voters:
        share = size.toxic / size.n
        return ToxicityModel({}, 0.0, float(np.log(share / (1 - share))), frozenset())
    strong = frozenset(r.term for r in ranked if r.odds > 2.5)
    place = {t: i for i, t in enumerate(voters)}

    def look(batches):
        for batch in batches:
            found = [dict(zip(t, c)) for t, c in zip(batch.terms, batch.counts)]
            yield pd.DataFrame({"hits": [[place[t] for t in f if t in place] for f in found], "rate": [voter_rate(f, strong) for f in found], "toxic": batch.toxic})

    rows = seen.mapInPandas(look, "hits array<int>, rate double, toxic int").toPandas()  # at most max_rows short lists
    x = np.zeros((len(rows), len(voters) + 2), np.float32)
    for i, hits in enumerate(rows.hits):
        x[i, np.asarray(hits, int)] = 1
    post = label_model(x[:, :-2], rows.toxic.to_numpy())
    x[:, -2], x[:, -1] = rows.rate, 1
    w = fit_linear(x, post)
    return ToxicityModel(dict(zip(voters, map(float, w[:-2]))), float(w[-2]), float(w[-1]), strong)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row, in place of any such column; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def toxicity(text: pd.Series) -> pd.Series:
        return text.map(model.score, na_action=None).astype(float)

    return docs.withColumn("score", toxicity(F.coalesce(F.col(text_col), F.lit(""))))


def fold(folds: int):
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def score_toxicity(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs = read(spark, dataset_dir, "documents").select("doc_id", "text")
    model = train(docs.where(fold(5) != 0), read(spark, dataset_dir, "labels").where(fold(5) != 0))
    return score(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
