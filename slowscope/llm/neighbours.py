"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised with its own
codebook. A cell is a pair of centroids, so two small codebooks give a fine
grid. A query visits cells in order of the summed distance of their two
centroids, taken from a heap, until they hold enough vectors; those are then
ranked by their true distance.

Equal vectors are indexed once, with the few smallest of their ids that can
ever be among the nearest, and vectors lie on shelves of bounded size, so
neither copies nor crowded regions end up in one task.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowscope.llm.common import read, stored

SHELF = 4096  # vectors that are compared side by side in one group, about


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` as doubles, without ids or vectors that are null, zero or not finite.

    If an id occurs again, its least vector counts. Vectors of another length
    than most take no part either.
    """
    v = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null and size(embedding) > 0")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)) & F.exists("embedding", lambda x: x != 0)
    one = v.where(sound).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    usual = one.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return one.where(F.size("embedding") == (usual.n if usual else 0))


def codebook(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by k-means from evenly spaced starting rows."""
    if not points.shape[1]:  # the second half of vectors with one component
        return points[:1]
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(k, len(centres))).astype(int)]
    for _ in range(rounds):
        near = nearest_centre(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        n = np.bincount(near, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances (points, centres)."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([distances(points[i : i + 8192], centres).argmin(1) for i in range(0, len(points), 8192)] or [np.zeros(0, int)])


def visit(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells to search, nearest first, until they hold ``enough`` vectors or all cells are taken.

    ``left`` and ``right`` are the distances from the query to the two
    codebooks and ``sizes[i, j]`` the vectors of each cell.
    """
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, found, cells = [(left[a[0]] + right[b[0]], 0, 0)], 0, []
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        cell = a[i], b[j]
        if sizes[cell]:
            cells.append(int(cell[0]) * len(b) + int(cell[1]))
            found += int(sizes[cell])
        if j + 1 < len(b):
            heapq.heappush(heap, (left[a[i]] + right[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (left[a[i + 1]] + right[b[0]], i + 1, 0))
    return cells


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.6, centres: int = 64, sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors of every query: ``query_id, rank, vec_id, score`` (Euclidean distance).

    Both inputs have ``vec_id, embedding`` as from ``usable``; a query's own id
    is never among its neighbours. Ties go to the smaller id. Codebooks are
    fitted on at most ``sample`` vectors; all vectors are indexed. ``share`` of
    the index, or a few times ``k`` vectors if that is more, is ranked for each query: vectors without clusters need much of
    it for a high recall, clustered ones far less.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    few = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = stored(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    n = distinct.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fit = np.array([r.embedding for r in distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample).collect()])
    half = (fit.shape[1] + 1) // 2
    books = codebook(fit[:, :half], centres), codebook(fit[:, half:], centres)
    width = len(books[1])

    def place(batches):
        for batch in batches:
            x = np.array(batch.embedding.tolist())
            if len(x):
                yield batch.assign(cell=nearest_centre(x[:, :half], books[0]) * width + nearest_centre(x[:, half:], books[1]))

    index = stored(distinct.mapInPandas(place, "embedding array<double>, ids array<long>, cell int"), "multi-index")
    sizes = np.zeros((len(books[0]), width), np.int64)
    for r in index.groupBy("cell").count().collect():  # at most the square of ``centres``
        sizes[r.cell // width, r.cell % width] = r["count"]
    # Neighbouring cells share a shelf of about SHELF vectors; a fuller cell has several shelves.
    starts = np.cumsum(sizes.ravel()) - sizes.ravel()
    first, last = starts // SHELF, (starts + np.maximum(sizes.ravel() - 1, 0)) // SHELF

    def route(batches):
        for batch in batches:
            rows = []
            for query_id, query in zip(batch.vec_id, batch.embedding):
                x = np.asarray(query)[None]
                cells = np.array(visit(distances(x[:, :half], books[0])[0], distances(x[:, half:], books[1])[0], sizes, max(4 * k, math.ceil(share * n))))
                low, high = first[cells], last[cells]
                shelves = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high)]))
                rows += [(query_id, query, int(s), cells[(low <= s) & (s <= high)]) for s in shelves]
            yield pd.DataFrame(rows, columns=["query_id", "query", "shelf", "cells"])

    def shelve(batches):
        for batch in batches:
            spread = pd.util.hash_array(batch.ids.str[0].to_numpy(np.int64)) % np.uint64(1 << 31)
            low, high = first[batch.cell], last[batch.cell]
            yield batch.assign(shelf=low + spread.astype(np.int64) % (high - low + 1))

    def compare(key, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "ids": [], "score": []})]
        if len(held):
            x, least, ids = np.array(held.embedding.tolist()), held.ids.str[0].to_numpy(), held.ids.map(list)
            for query_id, query, cells in zip(asked.query_id, asked["query"], asked.cells):
                mine = np.flatnonzero(np.isin(held.cell, cells))
                d = np.sqrt(((x[mine] - query) ** 2).sum(axis=1))
                best = np.lexsort((least[mine], d))[: k + 1]
                out.append(pd.DataFrame({"query_id": query_id, "ids": ids.iloc[mine[best]], "score": d[best]}))
        return pd.concat(out[len(out) > 1 :])

    asked = queries.select("vec_id", "embedding").mapInPandas(route, "query_id long, query array<double>, shelf long, cells array<int>")
    held = index.mapInPandas(shelve, "embedding array<double>, ids array<long>, cell int, shelf long")
    near = asked.groupBy("shelf").cogroup(held.groupBy("shelf")).applyInPandas(compare, "query_id long, ids array<long>, score double")
    ranked = near.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = stored(usable(read(spark, dataset_dir, "embeddings")), "vectors")
    return search(vectors, vectors.where("vec_id % 100 = 0"))
