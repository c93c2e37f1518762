"""Ranking of linked lists that are too long for one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowscope.llm.common import stored


def rank_short(links: pd.DataFrame) -> np.ndarray:
    """Steps from every element of ``links (id, next, steps)`` to the end of its list, by pointer jumping."""
    n = len(links)
    place = pd.Index(links.id)
    after = np.r_[np.where(links.next.isna(), n, place.get_indexer(links.next.fillna(-1))), n]
    rank = np.r_[links.steps.to_numpy(np.int64), 0]
    while (after[:n] < n).any():
        rank, after = rank + rank[after], after[after]
    return rank[:n]


def list_rank(links: DataFrame, short: int = 20_000) -> DataFrame:
    """``id, rank`` for ``links (id, next)``: the number of elements from each one to the end of its list, itself included.

    The last element of a list has a null ``next``; ids are never negative. Each
    round takes out about a quarter of the elements, no two of them neighbours,
    by coins that follow from the ids, until at most ``short`` are left for the
    driver to rank. Then the rounds are undone, last one first. Rows written add
    up to a fixed multiple of the list's length.
    """
    spark = links.sparkSession
    now, taken = stored(links.select("id", "next", F.lit(1).cast("long").alias("steps")), "list-links"), []
    while now.count() > short:
        coin = lambda name: F.xxhash64(F.lit(len(taken)), name) % 2 == 0
        leaves = coin("id") & ~F.coalesce(coin("next"), F.lit(False))
        marked = now.withColumn("leaves", leaves)
        out = marked.where("leaves").select("id", "next", "steps")
        skipped = out.select(F.col("id").alias("next"), F.col("next").alias("beyond"), F.col("steps").alias("more"), F.lit(True).alias("skip"))
        kept = marked.where("not leaves").select("id", "next", "steps").join(skipped, "next", "left")
        taken.append(out)
        now = stored(kept.select("id", F.when(F.col("skip"), F.col("beyond")).otherwise(F.col("next")).alias("next"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "list-links")
    rest = now.toPandas().astype({"next": "Int64"})
    ranked = spark.createDataFrame(pd.DataFrame({"id": rest.id, "rank": rank_short(rest)}), "id long, rank long")
    for out in reversed(taken):
        known = ranked.select(F.col("id").alias("next"), F.col("rank").alias("beyond"))
        back = out.join(known, "next", "left").select("id", (F.col("steps") + F.coalesce("beyond", F.lit(0))).alias("rank"))
        ranked = stored(ranked.unionByName(back), "list-ranks")
    return ranked
