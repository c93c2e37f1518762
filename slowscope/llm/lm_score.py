"""Log-probabilities of texts under a word bigram model with deleted interpolation.

The probability of a word mixes three estimates: its share after the previous
word, its share of all words, and an even share for every word. The mixture
depends on how often the previous word was seen; expectation maximisation
finds the weights on held-out counts, that is with each document's own words
taken out of the counts.

The counts cover all training text and are never gathered in one place: each
block of documents gets the totals of its own words and word pairs (see
``tally``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.llm.common import read
from slowscope.llm.tally import bundle, corpus_size, tally, totals_of, unpack, with_ids, without_marks
from slowscope.llm.wordhash import hashed_words, pairs

END = np.uint64(0x5BF03635D1E1A0E3)  # stands for the end of a text
BUCKETS = 24  # by powers of two of the previous word's count
ABSENT = 0xFFFF  # cell of an estimate that is 0; others are rounded logarithms


class Grams:
    """The words and word pairs of a block: distinct hashes in order, and each token's place among them."""

    def __init__(self, texts: list[bytes]):
        words, n = hashed_words(texts)
        self.n_tokens = n + 1
        ends = np.cumsum(self.n_tokens) - 1
        tokens = np.full(int(self.n_tokens.sum()), END, np.uint64)
        tokens[np.delete(np.arange(len(tokens)), ends)] = words
        self.doc = np.repeat(np.arange(len(n)), self.n_tokens)
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.before = np.r_[self.word[ends[:1]], self.word[:-1]]  # a text starts after the end of another
        self.pairs, self.pair = np.unique(pairs(self.words[self.before], tokens), return_inverse=True)


def grams_of(block: pd.Series):
    """Training counts of a block's words (kind 1) and word pairs (kind 2)."""
    g = Grams(unpack(block.text))
    used = ~np.asarray(block.held_out, bool)[g.doc]
    yield 1, g.words, np.bincount(g.word[used], minlength=len(g.words))
    yield 2, g.pairs, np.bincount(g.pair[used], minlength=len(g.pairs))


def _own(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often each token's n-gram occurs in the token's own document."""
    _, at, n = np.unique(doc * (int(place.max()) + 1) + place, return_inverse=True, return_counts=True)
    return n[at].astype(np.float64)


def learn_weights(cells: pd.DataFrame, even: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights (bucket, estimate) from counted cells ``bucket, pair, word, n`` of the pair and word estimates.

    A bucket starts from the weights of the one below it, and is counted as if
    it had seen ten tokens mixed like that, so empty buckets are defined.
    """
    out, start = np.zeros((BUCKETS, 3)), np.array([0.3, 0.6, 0.1])
    for bucket in range(BUCKETS):
        mine = cells[cells.bucket == bucket]
        p = np.column_stack([mine.pair, mine.word, np.full(len(mine), even)])
        n, w = mine.n.to_numpy(np.float64), start
        for _ in range(rounds):
            mix = p * w
            w = (10 * start + (mix * (n / mix.sum(axis=1))[:, None]).sum(axis=0)) / (10 + n.sum())
        out[bucket] = start = w
    return out


def score_texts(docs: DataFrame, block_chars: int = 4_000_000) -> DataFrame:
    """Score all rows of ``docs (doc_id, text, held_out)`` with a model of the rows that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. The base model is add-0.1 smoothing of single words. An empty or
    null text is a lone end mark. Repeated rows count, and are scored, each.
    """
    blocks = bundle(with_ids(docs).select("doc_id", "held_out", "text"), block_chars)
    totals = tally(blocks.select("block", "held_out", "text"), grams_of, max(1, blocks.count()))
    tokens, distinct = corpus_size(totals, 1)
    even = 1 / (distinct + 1)
    bucket = lambda n: np.minimum(np.log2(n + 1).astype(int), BUCKETS - 1)

    def held_out_cells(key, block: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, b in block.iterrows():
            g = Grams(unpack(b.text))
            used = ~np.asarray(b.held_out, bool)[g.doc]
            word, pair = totals_of(rows, 1), totals_of(rows, 2)
            own = _own(g.doc, g.word)
            context = word[g.before] - np.r_[1, own[:-1]]  # a text has one end, which precedes the next text's first word
            p_pair = np.maximum(pair[g.pair] - _own(g.doc, g.pair), 0) / np.maximum(context, 1)
            p_word = np.maximum(word[g.word] - own, 0) / max(tokens, 1)
            cell = lambda p: np.where(p > 0, np.round(-4 * np.log(np.maximum(p, 1e-300))), ABSENT).astype(np.int64)
            found.append(((bucket(np.maximum(context, 0)) << 32) + (cell(np.minimum(p_pair, 1)) << 16) + cell(p_word))[used])
        cells, n = np.unique(np.concatenate(found), return_counts=True)
        return pd.DataFrame({"bucket": cells >> 32, "pair": cells >> 16 & 0xFFFF, "word": cells & 0xFFFF, "n": n})

    def score(key, block: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        word, pair = totals_of(rows, 1), totals_of(rows, 2)
        for _, b in block.iterrows():
            g = Grams(unpack(b.text))
            c, context = word[g.word], word[g.before]
            w = weights[bucket(context)]
            p = w[:, 0] * np.minimum(pair[g.pair] / np.maximum(context, 1), 1) + w[:, 1] * c / max(tokens, 1) + w[:, 2] * even
            base = np.log10((c + 0.1) / (tokens + 0.1 * (distinct + 1)))
            total = lambda x: np.bincount(g.doc, x, len(g.n_tokens))
            out.append(pd.DataFrame({"doc_id": b.doc_id, "held_out": b.held_out, "n_tokens": g.n_tokens, "n_known": total(c > 0).astype(int), "train_tokens": tokens, "base_score": total(base), "score": total(np.log10(p))}))
        return pd.concat(out)

    cells = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(held_out_cells, "bucket int, pair int, word int, n long")
    counted = cells.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()  # a bounded grid of rounded logarithms
    value = lambda cell: np.where(cell < ABSENT, np.exp(-cell / 4), 0)
    weights = learn_weights(counted.assign(pair=value(counted.pair), word=value(counted.word)), even)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return without_marks(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(score, schema))


def score_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Score all documents; a tenth of them, by a checksum of the id, is held out from the model."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score_texts(read(spark, dataset_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
