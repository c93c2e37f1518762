"""Clustering of vectors around centroids in exact integer arithmetic.

Components become integers, so few different values occur in each dimension. For
a block of vectors and each round, the squared differences between every
occurring value and every centroid are tabulated once. A distance is then a sum
of table entries, gathered by the codes of the vector's components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.llm.common import read, stored
from slowscope.llm.tally import NO_ID

BLOCK = 4096  # vectors with a table of their own; bounds the table, as no more values can occur
LIMIT = 2.0**27  # sums of squares over up to 128 dimensions of smaller integers fit 64 bits


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id, whole``: components times ``scale``, rounded down, of vectors with ``dims`` finite components.

    Vectors are left out if a component times ``scale`` reaches ``LIMIT``, as their distances would not fit 64 bits.
    """
    v = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
    sound = F.forall("x", lambda x: x.isNotNull() & (F.abs(x * scale) < LIMIT))  # NaN counts as greater than any number
    return v.where(F.size("x") == dims).where(sound).select("vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("whole"))


def encode(whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurring values with their dimensions, and for each component the place of its value among them."""
    codes, values, start = np.empty(whole.shape, np.int32), [], 0
    for d in range(whole.shape[1]):
        found, codes[:, d] = np.unique(whole[:, d], return_inverse=True)
        codes[:, d] += start
        values.append(found)
        start += len(found)
    return np.concatenate(values), np.repeat(np.arange(len(values)), [len(v) for v in values]), codes


def nearest(values: np.ndarray, dims: np.ndarray, codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every encoded vector and the squared distance to it; ties go to the smaller number."""
    table = (values[:, None] - centroids.T[dims]) ** 2
    distance = np.zeros((len(codes), len(centroids)), np.int64)
    for column in codes.T:
        distance += table[column]
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(codes)), cluster]


def encoded_blocks(vectors: DataFrame) -> DataFrame:
    """Store vectors as blocks: ids, occurring values, their dimensions and the codes of all components."""

    def blocks(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start : start + BLOCK]
                values, dims, codes = encode(np.stack(part.whole.to_numpy()))
                yield pd.DataFrame({"ids": [part.vec_id.tolist()], "vals": [values.tobytes()], "dims": [dims.astype(np.int32).tobytes()], "codes": [codes.tobytes()]})

    marked = vectors.withColumn("vec_id", F.coalesce("vec_id", F.lit(NO_ID)))
    return stored(marked.mapInPandas(blocks, "ids array<long>, vals binary, dims binary, codes binary"), "vector-blocks", "zstd")


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: str = "2:") -> DataFrame:
    """Cluster ``vectors (vec_id, embedding)``: one row per vector that ``whole_vectors`` keeps.

    The first centroids are the ``k`` vectors whose ids, written after ``seed``,
    have the smallest SHA-256. Each of the ``rounds`` assigns every vector to its
    nearest centroid and moves centroids to the mean of their vectors, rounded
    down; a centroid without vectors stays. Returns ``vec_id``, ``cluster``,
    the squared ``distance``, its sum over the cluster (``cluster_inertia``) and over
    all (``inertia``), and the digest of the final centroid. Equal vectors and
    repeated ids count each; vectors without id are clustered like others, but
    start a centroid only after those with one. No vectors give no rows.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dims, scale)
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "whole").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r.whole for r in first], np.int64)
    blocks = encoded_blocks(whole)

    def decoded(block):
        return np.frombuffer(block.vals, np.int64), np.frombuffer(block.dims, np.int32), np.frombuffer(block.codes, np.int32).reshape(-1, dims)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def sums(batches):
            total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                for block in batch.itertuples():
                    values, where, codes = decoded(block)
                    near, _ = nearest(values, where, codes, centroids)
                    np.add.at(total, near, values[codes])
                    n += np.bincount(near, minlength=len(n))
            yield pd.DataFrame({"cluster": np.arange(len(n)), "n": n, "total": list(total)})

        out = centroids.copy()
        partial = blocks.mapInPandas(sums, "cluster int, n long, total array<long>")
        exact = [F.sum(F.col("total")[d].cast("decimal(38,0)")).alias(str(d)) for d in range(dims)]
        for r in partial.groupBy("cluster").agg(F.sum("n").alias("n"), *exact).where("n > 0").collect():  # at most k rows
            out[r.cluster] = [int(r[str(d)]) // r.n for d in range(dims)]
        return out

    for _ in range(rounds):
        centroids = moved(centroids)

    def assign(batches):
        for batch in batches:
            for block in batch.itertuples():
                near, distance = nearest(*decoded(block), centroids)
                yield pd.DataFrame({"vec_id": block.ids, "cluster": near, "distance": distance})

    assigned = stored(blocks.mapInPandas(assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    rows = [(c, inertia[c], sum(inertia.values()), digest(centroids[c])) for c in inertia]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Forty clusters of all embeddings with 64 components."""
    return cluster(read(spark, dataset_dir, "embeddings"))
