"""Selection of training text that resembles a target, by importance resampling.

Two generative models count hashed words and word pairs: one over target
text, one over all text. The ratio of the probabilities that they give a document
is its weight. Gumbel noise added to the logarithm of the weights turns "take
the k largest" into sampling k documents without replacement with probability
in proportion to their weights.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.llm.common import broadcast_if_small, read, stored
from slowscope.llm.tally import with_ids, without_marks
from slowscope.llm.wordhash import by_size, hashed_words, pairs


def features(texts: list[str | None], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row number of every word and word pair of ``texts``."""
    words, lengths = hashed_words(texts)
    row = np.repeat(np.arange(len(lengths)), lengths)
    inside = row[1:] == row[:-1]
    grams = np.concatenate([words, pairs(words[:-1], words[1:])[inside]])
    return (grams % np.uint64(buckets)).astype(np.int64), np.concatenate([row, row[1:][inside]])


def count_features(docs: DataFrame, buckets: int) -> np.ndarray:
    """How often words and word pairs of all rows of ``docs (text)`` fall into each bucket."""

    def count(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in by_size(batch):
                totals += np.bincount(features(part.text.tolist(), buckets)[0], minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": totals})

    rows = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets)
    out[rows.bucket] = rows.n
    return out


def gumbel(seed: int, *key: Column) -> Column:
    """Gumbel noise that depends on ``key`` and ``seed`` alone, so reruns agree."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(unit))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a stored column, by narrowing histograms: no sort, and only bucket counts reach the driver."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if k <= 0 or low is None:
        return math.inf
    while low < high:
        width = (high - low) / 1024
        if width == 0 or low + width == low or high - width == high:
            values = df.where(F.col(column).between(low, high)).groupBy(column).count().orderBy(F.desc(column)).collect()
            steps = [(r[0], r[0], r["count"]) for r in values]
        else:
            cell = F.least(F.floor((F.col(column) - low) / width), F.lit(1023))
            cells = df.where(F.col(column).between(low, high)).groupBy(cell.alias("cell")).agg(F.count("*").alias("n"), F.min(column), F.max(column)).collect()
            steps = [(r[2], r[3], r.n) for r in sorted(cells, key=lambda r: -r.cell)]
        for low, high, n in steps:
            if k <= n:
                break
            k -= n
    return low


def resample(docs: DataFrame, target: DataFrame, share: float = 0.5, buckets: int = 10_000, seed: int = 0) -> DataFrame:
    """Sample ``share`` of ``docs (doc_id, text)`` towards the texts of ``target (text)``.

    Every row comes back with ``importance`` (log ratio of the two models),
    ``sample_key`` and ``selected``. Documents without words have importance
    0, like text that both models find equally likely. Rows that repeat an id
    and text are selected together. Without target text the sample is uniform.
    """
    raw, wanted = count_features(docs, buckets), count_features(target, buckets)
    ratio = np.log((wanted + 1) / (wanted.sum() + buckets)) - np.log((raw + 1) / (raw.sum() + buckets)) if wanted.any() else np.zeros(buckets)

    def weigh(batches):
        for batch in batches:
            for part in by_size(batch):
                bucket, row = features(part.text.tolist(), buckets)
                yield pd.DataFrame({"doc_id": part.doc_id, "noise": part.noise, "importance": np.bincount(row, ratio[bucket], len(part))})

    noise = gumbel(seed, F.col("doc_id"), F.col("text")).alias("noise")
    weighed = with_ids(docs).select("doc_id", "text", noise).mapInPandas(weigh, "doc_id long, noise double, importance double")
    keyed = stored(without_marks(weighed).select("doc_id", "importance", (F.col("importance") + F.col("noise")).alias("sample_key")), "importances")
    least = kth_largest(keyed, "sample_key", math.ceil(share * keyed.count()))
    return keyed.withColumn("selected", F.col("sample_key") >= F.lit(least))


def select_quality_text(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Half of all documents, drawn towards text like the rows labelled as good."""
    docs = read(spark, dataset_dir, "documents").select("doc_id", "text")
    good = broadcast_if_small(stored(read(spark, dataset_dir, "labels").where("quality = 1 and doc_id is not null").select("doc_id").distinct(), "good-ids"))
    sample = resample(docs, docs.join(good, "doc_id", "left_semi"))
    return sample.join(good.withColumn("target", F.lit(True)), "doc_id", "left").fillna({"target": False})
